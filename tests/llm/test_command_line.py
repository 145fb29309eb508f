import pytest

from demandcycles.llm import queries
from demandcycles.llm.__main__ import main
from tests.support import get_data_dir


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(queries.__all__) <= set(capsys.readouterr().out.split())


def test_query_writes_result_to_target(spark, tmp_path):
    main(
        [
            "pages_without_boilerplate",
            "--warehouse",
            get_data_dir("sf0.001"),
            "--target",
            f"{tmp_path}/texts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/texts").count() == 50
