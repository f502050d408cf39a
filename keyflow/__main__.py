"""Run one job and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ck \\
        keyflow/__main__.py posts_per_talk hdfs:///data/topics hdfs:///out/talks keyword=bdxio

or ``python -m keyflow JOB ROOT OUT [name=value ...]``. Values that look like
integers or numbers are passed as such, unless the parameter is a text.
"""

from __future__ import annotations

import inspect
import os
import sys

from pyspark.sql import SparkSession

if not __package__:
    # Run as a file (spark-submit keyflow/__main__.py): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _value(text: str, default: object):
    if isinstance(default, str):
        return text
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    from keyflow.jobs import JOBS, run
    from keyflow.session import configure_for_scale

    name, root, out, *rest = argv
    if name not in JOBS:
        print(f"unknown job {name}; one of: {', '.join(sorted(JOBS))}")
        return 2
    known = inspect.signature(JOBS[name]).parameters
    params = {k: _value(v, known[k].default if k in known else None) for k, v in (p.split("=", 1) for p in rest)}
    spark = SparkSession.builder.appName(f"keyflow {name}").getOrCreate()
    configure_for_scale(spark)
    run(spark, name, root, **params).write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
