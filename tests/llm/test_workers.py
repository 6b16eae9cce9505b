"""All jobs on executors that cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

ROOT = str(Path(__file__).parents[2])
RUN = """
import sys, tempfile
from pyspark.sql import SparkSession
settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")}
spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
sys.path.insert(0, sys.argv[1])  # after the workers' own path is settled
import corpus_pipeline
from loadcast.llm import benchmarks, lexical, negatives, ngrams, pieces, quality, repeats, simhash, token_files, vectors, warc
jobs = [
    benchmarks.document_leaks, lexical.benchmark_neighbours, ngrams.document_scores, pieces.document_pieces, quality.document_quality, repeats.document_repeats,
    simhash.document_groups, token_files.document_tokens, vectors.embedding_groups, warc.archived_pages, corpus_pipeline.run,
]
embeddings = spark.read.parquet(sys.argv[2] + "/embeddings.parquet")
print("loadcast.llm.negatives", negatives.hard_negatives(embeddings, embeddings.vec_id % 50 == 0).count())
for job in jobs:
    print(job.__module__, job(spark, sys.argv[2]).count())
"""


def test_jobs_run_where_the_workers_lack_the_package(tmp_path):
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != Path(ROOT)]
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    done = subprocess.run(
        [sys.executable, "-c", RUN, ROOT, data], cwd=tmp_path, env=os.environ | {"PYTHONPATH": os.pathsep.join(paths)}, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-3000:]
    counts = [int(line.split()[-1]) for line in done.stdout.splitlines() if line.startswith(("loadcast", "corpus_pipeline"))]
    assert len(counts) == 12 and all(counts)
