import pytest

from blotter.catalog import JOBS
from blotter.cli import main
from tests.support import incident, tuples, write_sources


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, incidents=[incident(1), incident(2, "2012-05-05", arrest=True)]
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "kpi_arrest_rate",
            source_dir,
            "--period",
            "2012-01-01..2012-12-31",
            "--save",
            output_path,
        ]
    )
    assert tuples(spark.read.parquet(output_path)) == [(1.0, 1, 1, 100.0)]


def test_adhoc_query_prints_result_to_stdout(spark, tmp_path, capsys):
    source_dir = write_sources(
        tmp_path, incidents=[incident(1), incident(2, district=2.0, block="ELSEWHERE")]
    )
    query_args = "--by block --measures incidents=count:code_id warmest=max:temp --only district=2"
    main(["adhoc_model_query", source_dir, *query_args.split()])
    assert "|ELSEWHERE|1        |50.0   |\n+" in capsys.readouterr().out


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)])
def test_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: blotter" in capsys.readouterr().out
