import sys

from hearthroll.cli import main

sys.exit(main())
