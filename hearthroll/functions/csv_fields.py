"""Split a line of a register CSV file into fields.

``from_csv`` pads or truncates a line to fit its schema and misparses an unclosed quote at the end of
the line, whereas the audits need the fields that are actually present.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field, excluding its closing quote. In a quoted field, commas are
# literal and quotes are escaped by doubling. An unclosed quote extends to the end of the line, and a
# closing quote followed by more text is kept along with that text.
_FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*+(?:"[^,]+)?|[^,]*)'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(F.substr(field, F.lit(2)), F.lit('""'), F.lit('"'))
    return (
        F.when(field.isin("", '"'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields. Empty fields become null; whitespace is preserved."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1),
        _unquote,
    )
