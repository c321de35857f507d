"""Exact deduplication as a stateful stream, using only built-in operations.

The first stream maps each incoming document to an entry: its digest, its id and its locator (the
file and row index of its text). The second aggregates the entries into RocksDB state that never
expires, holding the entry count and the entry to keep for each digest. Entries that share a digest
are duplicate candidates. Only candidates have their texts fetched by locator and compared byte for
byte, so texts never enter the state store and a hash collision never drops a document.

Each task pre-aggregates its entries to one row per digest before updating the state. Joins on the
digest run between materialized tables, where adaptive query execution handles skewed keys.
Candidate locators are broadcast to the scan in bounded batches, so other texts are shuffled only
after a hash collision.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.corpus import null_to_empty, as_row_struct
from scoreloom.operators.ordering import number_rows
from scoreloom.schemas import BOOLEAN, LONG, TEXT, build_schema
from scoreloom.sources import storage
from scoreloom.sources.streams import (
    MAX_FILES_PER_BATCH,
    await_termination,
    start_stream,
    read_table_stream,
)
from scoreloom.sources.versions import resolve_output_location

_DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=TEXT)
_ENTRY_SCHEMA = build_schema(doc_id=LONG, file=TEXT, row=LONG)
_DIGEST_ENTRY_SCHEMA = build_schema(digest=TEXT, entry=_ENTRY_SCHEMA)
_CANDIDATE_SCHEMA = build_schema(digest=TEXT, keeper=_ENTRY_SCHEMA, group_size=LONG)
_FETCHED_TEXT_SCHEMA = build_schema(tag=LONG, is_keeper=BOOLEAN, text=TEXT)

# Maximum number of locators per broadcast, regardless of corpus size.
_CANDIDATES_PER_FETCH = 300_000


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


class ExactDedupStream:
    """Incrementally finds duplicates in an append-only Parquet table of ``doc_id`` and ``text``.

    Rows are duplicates if their texts are identical, with null treated as empty. The row with the
    largest id is kept. Null ids sort first, and ties on id and text go to the last stored row.
    A new instance with the same ``location`` resumes from its checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        location: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source_path
        self.digest = digest
        self.location = resolve_output_location(spark, location, "exact_dedup")

    def catch_up(
        self, files_per_batch: int = MAX_FILES_PER_BATCH
    ) -> "ExactDedupStream":
        """Ingest the files added since the last call and update the state."""
        docs_df = read_table_stream(
            self.spark, self.source, _DOCUMENT_SCHEMA, files_per_batch
        )
        entries_df = docs_df.select(
            self.digest(null_to_empty()).alias("digest"), _build_entry(docs_df)
        )
        entries_writer = entries_df.writeStream.format("parquet").option(
            "path", self._path("entries")
        )
        await_termination(
            start_stream(self.spark, entries_writer, self._path("entries_checkpoint"))
        )

        candidates_path = self._path("hits")

        def append_candidates(batch_df: DataFrame, _batch_id: int) -> None:
            batch_df.filter("group_size > 1").write.mode("append").parquet(
                candidates_path
            )

        entry_log_df = read_table_stream(
            self.spark, self._path("entries"), _DIGEST_ENTRY_SCHEMA, files_per_batch
        )
        candidates_writer = (
            _aggregate_duplicate_groups(entry_log_df, "digest")
            .writeStream.outputMode("update")
            .foreachBatch(append_candidates)
        )
        await_termination(
            start_stream(self.spark, candidates_writer, self._path("state_checkpoint"))
        )
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` per ingested row."""
        return self._verified().select(
            "entry.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("entry") == F.col("keeper")).alias("kept"),
            "digest",
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all their columns, excluding detected duplicates."""
        docs_df = self.spark.read.parquet(self.source)
        duplicates_df = self._verified().filter("entry != keeper")
        located_docs_df = docs_df.select(as_row_struct(docs_df), _build_entry(docs_df))
        return located_docs_df.join(duplicates_df, "entry", "anti").select("row.*")

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _read(self, name: str, schema) -> DataFrame:
        path_exists = storage.exists(self.spark, self._path(name))
        return storage.read_folders(
            self.spark, [self._path(name)] if path_exists else [], schema
        )

    def _verified(self) -> DataFrame:
        """Return every entry's digest, ``keeper`` and ``group_size``, with collisions resolved."""
        with storage.scratch_tables(self.spark) as materialize:
            # Both values only increase, so max gives the latest state even if a batch was replayed.
            latest_exprs = [
                F.max(name).alias(name) for name in ("keeper", "group_size")
            ]
            candidates_df = materialize(
                self._read("hits", _CANDIDATE_SCHEMA)
                .groupBy("digest")
                .agg(*latest_exprs)
            )
            entries_df = self._read("entries", _DIGEST_ENTRY_SCHEMA).join(
                candidates_df, "digest", "left"
            )
            entries_df = entries_df.withColumn("keeper", F.coalesce("keeper", "entry"))
            entries_df = storage.materialize(
                entries_df.fillna({"group_size": 1}), "copies"
            )

            docs_df = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
            located_docs_df = docs_df.select(
                _build_entry(docs_df), null_to_empty().alias("text")
            )
            collisions_df = _find_hash_collisions(
                located_docs_df, entries_df.filter("group_size > 1"), materialize
            )
            if collisions_df.isEmpty():
                return entries_df

            collisions_df, join_condition = materialize(
                collisions_df.distinct()
            ), _short_digest() == F.col("tag")
            colliding_entries_df = entries_df.join(
                collisions_df, join_condition, "semi"
            ).select("digest", "entry")
            colliding_docs_df = materialize(
                located_docs_df.join(colliding_entries_df, "entry")
            )
            regrouped_df = colliding_docs_df.join(
                materialize(_aggregate_duplicate_groups(colliding_docs_df, "text")),
                "text",
            ).drop("text")
            confirmed_df = entries_df.join(collisions_df, join_condition, "anti")
            return storage.materialize(confirmed_df.unionByName(regrouped_df), "copies")


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate rows by text using the ``ExactDedupStream`` rules, preserving all columns."""
    return (
        ExactDedupStream(docs_df.sparkSession, _ensure_parquet_path(docs_df))
        .catch_up()
        .survivors()
    )


def _build_entry(docs_df: DataFrame) -> Column:
    metadata = docs_df.metadataColumn("_metadata")
    locator = metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), *locator).alias(
        "entry"
    )


def _aggregate_duplicate_groups(entries_df: DataFrame, key_col: str) -> DataFrame:
    return entries_df.groupBy(key_col).agg(
        F.max("entry").alias("keeper"), F.count("*").alias("group_size")
    )


def _short_digest() -> Column:
    """Hash the digest to a 64-bit join key. A collision only causes an extra regrouping by text."""
    return F.xxhash64("digest")


def _find_hash_collisions(
    located_docs_df: DataFrame,
    candidates_df: DataFrame,
    materialize: storage.Materializer,
) -> DataFrame:
    """Return the ``tag`` of each candidate whose text differs from that of its ``keeper``."""
    spark = located_docs_df.sparkSession
    with storage.scratch_folder(
        spark, storage.create_work_folder(spark, "hits")
    ) as folder:
        texts_df = _fetch_candidate_texts(located_docs_df, candidates_df, folder)
        keeper_texts_df = texts_df.filter("is_keeper").select(
            "tag", F.col("text").alias("kept_text")
        )
        mismatched_df = (
            texts_df.filter("NOT is_keeper")
            .join(keeper_texts_df, "tag")
            .filter("text != kept_text")
        )
        return materialize(mismatched_df.select("tag"))


def _fetch_candidate_texts(
    located_docs_df: DataFrame, candidates_df: DataFrame, folder: str
) -> DataFrame:
    """Materialize each candidate's ``text``, ``tag`` and ``is_keeper`` without shuffling texts.

    Each batch of candidates covers a contiguous range of files, and its scan prunes all others.
    Locators are joined by hash; a false match can only cause an unnecessary regrouping.
    """
    is_keeper = (F.col("entry") == F.col("keeper")).alias("is_keeper")
    locators_df = candidates_df.select(
        "entry.file", "entry.row", _short_digest().alias("tag"), is_keeper
    )
    lookup_df = storage.save_table(
        _assign_fetch_batches(locators_df), f"{folder}/locators", ["portion"]
    )
    file_ranges = (
        lookup_df.groupBy("portion").agg(F.min("file"), F.max("file")).collect()
    )

    lookup_df = lookup_df.withColumn("locator", F.xxhash64("file", "row"))
    located_docs_df = located_docs_df.withColumn(
        "locator", F.xxhash64("entry.file", "entry.row")
    )
    for batch_id, first_file, last_file in file_ranges:
        pruned_df = located_docs_df.filter(
            F.col("entry.file").between(first_file, last_file)
        )
        matched_df = pruned_df.join(
            F.broadcast(lookup_df.filter(F.col("portion") == batch_id)), "locator"
        )
        matched_df.select(*_FETCHED_TEXT_SCHEMA.names).write.parquet(
            f"{folder}/{batch_id}"
        )
    batch_paths = [f"{folder}/{file_range.portion}" for file_range in file_ranges]
    return storage.read_folders(
        candidates_df.sparkSession, batch_paths, _FETCHED_TEXT_SCHEMA
    )


def _assign_fetch_batches(locators_df: DataFrame) -> DataFrame:
    if locators_df.count() <= _CANDIDATES_PER_FETCH:
        return locators_df.withColumn("portion", F.lit(0))
    numbered_df = number_rows(locators_df, ["file", "row"], name="portion")
    return numbered_df.withColumn(
        "portion", F.floor(F.col("portion") / _CANDIDATES_PER_FETCH)
    )


def _ensure_parquet_path(docs_df: DataFrame) -> str:
    """Return the path of a Parquet table with exactly these rows, writing one if needed."""
    spark = docs_df.sparkSession
    plan = docs_df._jdf.queryExecution().analyzed()
    if plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet":
        root_paths = plan.relation().location().rootPaths()
        if (
            root_paths.size() == 1
            and spark.read.parquet(root_paths.head().toString()).schema
            == docs_df.schema
        ):
            return root_paths.head().toString()
    staging_path = storage.create_work_folder(spark, "documents")
    docs_df.write.parquet(staging_path)
    return staging_path
