from hearthroll.llm import __main__ as command_line
from hearthroll.llm.token_store import TokenStore
from tests.llm.corpus import write_corpus
from tests.support import latest, to_tuples


def test_query_publishes_result_alongside_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    output_dir = tmp_path / "out"
    command_line.main(
        [
            "token_files",
            write_corpus(tmp_path, [(7, "a b", "en")]),
            "--output",
            str(output_dir),
        ]
    )
    assert to_tuples(latest(spark, output_dir / "result").drop("ids_crc32")) == [
        (7, 0, 3)
    ]
    assert TokenStore(spark, str(output_dir / "tokens")).documents().count() == 1
