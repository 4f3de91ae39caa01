"""Command line: ``python -m quakelake <command> ...``.

Commands:
  refresh SOURCE ROOT            rebuild manifest, Bronze, Silver, rejects and Gold under ROOT
  refresh-files PATHS ROOT       the same from delivered CSV files in storage
  incremental SOURCE ROOT [N]    ingest pending files, N files per batch (default 1)
  star SOURCE ROOT               publish the four star-schema tables
  question NAME SOURCE ROOT      answer a question job from the layers published under ROOT

SOURCE is a folder with catalog_lines, catalog_files and dashboard_filters.
The session comes from SparkSession.builder, so spark-submit settings apply.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession


def main(argv: list[str]) -> int:
    if len(argv) < 3 or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0 if argv and argv[0] in ("-h", "--help") else 2
    from quakelake.lake import LakeLayout
    from quakelake.plans import incremental, jobs, refresh
    from quakelake.plans.build import PublishedBuild

    spark = SparkSession.builder.appName(f"quakelake-{argv[0]}").getOrCreate()
    command = argv[0]
    if command == "refresh":
        refresh.refresh_catalog(spark, argv[1], argv[2]).show(truncate=False)
    elif command == "refresh-files":
        refresh.refresh_from_files(spark, argv[1].split(","), argv[2]).show(truncate=False)
    elif command == "incremental":
        per_batch = int(argv[3]) if len(argv) > 3 else 1
        runs = incremental.ingest_pending(spark, argv[1], argv[2], per_batch)
        print(f"batches run: {runs}")
    elif command == "star":
        refresh.star_schema_load(spark, argv[1], argv[2]).show(truncate=False)
    elif command == "question" and len(argv) >= 4:
        job = getattr(jobs, argv[1])
        job(spark, argv[2], build=PublishedBuild(spark, argv[2], LakeLayout(argv[3]))).show(50, truncate=False)
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
