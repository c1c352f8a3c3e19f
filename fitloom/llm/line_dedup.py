"""Incremental line-level deduplication across batches of documents.

Hashes of previously seen lines are stored in sorted runs: identically bucketed Parquet tables that a batch can be
sort-merge joined against without shuffling the runs. Each batch adds a run, and a full level is compacted into one run
at the next level, which keeps the run count logarithmic in the number of batches.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.sql import text_literal
from fitloom.llm.documents import row_key, unnest_document, nest_document
from fitloom.llm.text_arrays import WHITE_SPACE, text_udf
from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialize, new_work_dir, create_small_df
from fitloom.sources.tables import exists

MIN_CHARS = 10
LINES_PER_BUCKET = 5_000_000
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
MANIFEST_SCHEMA = (
    "n_buckets INT, runs_per_level INT, runs ARRAY<STRUCT<level: INT, name: STRING>>"
)


class IndexRun(NamedTuple):
    """An index subdirectory of distinct ``line`` hashes, each with the ``doc_id`` of its first occurrence."""

    level: int
    name: str


@dataclass(frozen=True)
class LineIndex:
    """An index of the line hashes from ``n_batches`` batches, stored in ``folder``.

    Storage is append-only and a batch is committed only when its manifest is written, so failed batches can be retried.
    Runs not listed in the latest manifest are ignored.
    """

    spark: SparkSession
    folder: str
    n_buckets: int
    runs_per_level: int
    runs: tuple[IndexRun, ...] = ()
    n_batches: int = 0

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        *,
        n_buckets: int | None = None,
        runs_per_level: int = 3,
    ):
        """Open the index in ``folder``, or create one with the given settings if none exists.

        ``n_buckets`` defaults to the shuffle partition count. It is capped at Spark's limit, giving larger buckets.
        """
        if runs_per_level < 2:
            raise ValueError(
                f"a level must hold at least two runs, not {runs_per_level}"
            )
        n_batches = next(
            n
            for n in count()
            if not exists(spark, f"{folder}/manifest-{n + 1}/_SUCCESS")
        )
        if n_batches == 0:
            requested_buckets = n_buckets or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            return cls(
                spark,
                folder,
                min(requested_buckets, int(spark.conf.get(MAX_BUCKETS_SETTING))),
                runs_per_level,
            )
        manifest = spark.read.parquet(f"{folder}/manifest-{n_batches}").first()
        return cls(
            spark,
            folder,
            manifest.n_buckets,
            manifest.runs_per_level,
            tuple(map(IndexRun._make, manifest.runs)),
            n_batches,
        )

    def add(self, lines: DataFrame) -> tuple["LineIndex", DataFrame]:
        """Index a batch from ``hash_lines``. Return the updated index and the lines first seen in another document."""
        new_lines = (
            lines.groupBy("line")
            .agg(F.min("doc_id").alias("doc_id"))
            .repartition(self.n_buckets, "line")
        )
        for run in self.runs:
            new_lines = new_lines.join(
                self._read(run).hint("merge"), "line", "left_anti"
            )
        new_run = self._write(new_lines, level=0)
        updated_index = replace(
            self,
            runs=self._compacted((*self.runs, new_run)),
            n_batches=self.n_batches + 1,
        )
        # Including doc_id in the join key spreads very common lines across tasks, avoiding skew.
        return updated_index, lines.join(
            self._read(new_run), ["line", "doc_id"], "left_anti"
        )

    def commit(self) -> None:
        """Write the manifest for the latest batch. Call after every batch, once its output has been persisted."""
        manifest = create_small_df(
            self.spark,
            [(self.n_buckets, self.runs_per_level, self.runs)],
            MANIFEST_SCHEMA,
        )
        manifest.write.parquet(
            f"{self.folder}/manifest-{self.n_batches}", mode="append"
        )

    def _compacted(self, runs: tuple[IndexRun, ...]) -> tuple[IndexRun, ...]:
        level = runs[-1].level
        older_runs = runs[: -self.runs_per_level]
        latest_runs = runs[-self.runs_per_level :]
        if len(latest_runs) < self.runs_per_level or latest_runs[0].level != level:
            return runs
        return self._compacted(
            (
                *older_runs,
                self._write(
                    reduce(DataFrame.union, map(self._read, latest_runs)), level + 1
                ),
            )
        )

    def _write(self, lines: DataFrame, level: int) -> IndexRun:
        run = IndexRun(level, f"run-{level}-{uuid.uuid4().hex}")
        # Use one task per bucket so each bucket is a single sorted file, even when merging several runs.
        partitioned = lines.repartitionById(
            self.n_buckets, F.pmod(F.hash("line"), self.n_buckets)
        )
        writer = partitioned.write.bucketBy(self.n_buckets, "line").sortBy("line")
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=f"{self.folder}/{run.name}")
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line BINARY, doc_id BIGINT) USING parquet CLUSTERED BY (line) SORTED BY (line) "
                f"INTO {self.n_buckets} BUCKETS LOCATION {text_literal(f'{self.folder}/{run.name}')}"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``key``, ``doc_id``, ``number`` and a 128-bit ``line`` hash per line of at least ``min_chars`` code points.

    Text is split on line feeds. Lines are stripped of whitespace and ASCII-lowercased before length checks and hashing.
    """

    def hash_text_lines(text: bytes) -> list[tuple[int, bytes]]:
        normalised = enumerate(
            line.strip(WHITE_SPACE) for line in text.lower().split(b"\n")
        )
        eligible = (
            (line_no, line)
            for line_no, line in normalised
            if len(line.decode(errors="replace")) >= min_chars
        )
        return [(line_no, xxhash.xxh3_128_digest(line)) for line_no, line in eligible]

    def hash_batch(texts: Sequence[bytes]) -> list[list[tuple[int, bytes]]]:
        return list(map(hash_text_lines, texts))

    lines = text_udf(hash_batch, "ARRAY<STRUCT<number: INT, line: BINARY>>")("text")
    doc_lines = docs.dropna(subset="doc_id").select(row_key(), lines.alias("lines"))
    return materialize(doc_lines.select("key", "key.doc_id", F.inline("lines")))


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove ``lines`` (rows from ``hash_lines``), adding the results as ``n_lines``, ``n_dropped`` and ``kept_text``."""
    dropped = materialize(
        lines.groupBy("key").agg(F.collect_set("number").alias("dropped"))
    )
    joined = lookup_join(nest_document(docs, row_key()), dropped, "key", "left")
    with_lines = joined.withColumn(
        "lines", F.split(F.coalesce("doc.text", F.lit("")), "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array())
    )
    return unnest_document(
        with_lines,
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(
            F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("kept_text"),
    )


def drop_repeated_lines(
    docs: DataFrame, *, min_chars: int = MIN_CHARS, n_batches: int = 4
) -> DataFrame:
    """Drop lines of ``text`` that also occur in a document with a smaller ``doc_id``; see ``remove_lines``.

    Documents are added to a new index in ``n_batches`` ascending id ranges; the batch count does not affect the result.
    The first document containing a line keeps every occurrence of it. Null or empty text counts as one empty line. Rows
    sharing an id are treated as one document, and rows with a null id are neither deduplicated nor indexed. Empty input
    gives empty output. Existing output columns are overwritten.
    """
    spark = docs.sparkSession
    lines = hash_lines(docs, min_chars)
    quantiles = [i / n_batches for i in range(n_batches)]
    n_lines, lower_bounds = lines.agg(
        F.count("*"), F.percentile_approx("doc_id", quantiles, accuracy=100)
    ).first()
    n_buckets = max(spark.sparkContext.defaultParallelism, n_lines // LINES_PER_BUCKET)
    index = LineIndex.open(
        spark, new_work_dir(spark, "line-index"), n_buckets=n_buckets
    )
    duplicates = lines.limit(0)
    for lower, upper in pairwise([None, *lower_bounds[1:], None] if n_lines else []):
        batch = lines if lower is None else lines.filter(F.col("doc_id") >= lower)
        index, batch_duplicates = index.add(
            batch if upper is None else batch.filter(F.col("doc_id") < upper)
        )
        duplicates = duplicates.unionByName(batch_duplicates)
    return remove_lines(docs, duplicates)
