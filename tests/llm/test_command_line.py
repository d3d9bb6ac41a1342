from cinefold.llm.__main__ import main
from tests.llm.corpora import create_df


def test_cli_writes_job_output(spark, tmp_path, work):
    create_df(spark, [(1, "All rights reserved.")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["license_report", str(tmp_path), "--output", work])
    assert spark.read.parquet(work).first().labels == "all-rights-reserved"
