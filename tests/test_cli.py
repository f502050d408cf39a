from keyflow.__main__ import main
from keyflow.jobs import JOBS


def test_cli_runs_a_job(spark, data_root, scratch):
    out = f"{scratch}/talks"
    assert main(["mentions_per_user", f"{data_root}/sf0.001", out, "keyword=bdxio"]) == 0
    assert spark.read.parquet(out).columns == ["user_name", "n_posts"]
    assert main(["mentions_per_user", f"{data_root}/sf0.001", out, "keyword=2017"]) == 0
    assert main(["no_such_job", "x", "y"]) == 2
    assert len(JOBS) >= 75


def test_every_job_takes_spark_and_root_and_says_what_it_does():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "root"], name
        assert (job.__doc__ or "").strip(), name
