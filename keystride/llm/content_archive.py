"""A content-addressed store of WARC records that deduplicates payloads by SHA-256.

``heads`` is a Parquet table of each record's raw header and payload address. ``payloads-N`` stores the
payloads in N buckets by address, so reading records back shuffles only their headers.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    first,
    greatest,
    least,
    length,
    lit,
    lower,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from keystride.llm.joins import HotKeys, salted_join
from keystride.llm.staging import stage
from keystride.llm.warc import extract_header_field, build_revisit_header
from keystride.session import eager_shuffle_cleanup, get_shuffle_partitions
from keystride.sources.scratch import create_directory, glob_paths
from keystride.sources.stored import StoredTable


class ContentArchive:
    """An archive stored in a folder. Payloads use an external table, as Spark keeps bucket metadata in its catalog."""

    def __init__(self, spark: SparkSession, folder: str):
        (location,) = glob_paths(spark, f"{folder}/payloads-*")
        self._spark = spark
        self._table = _register_payload_table(spark, location)
        self._heads = StoredTable(
            spark, f"{folder}/heads", "head binary, address binary, payload_bytes int"
        )

    @classmethod
    def create(cls, records: DataFrame, folder: str) -> "ContentArchive":
        """Create an archive in a new folder, with one bucket per shuffle partition, and add the initial records."""
        spark = records.sparkSession
        create_directory(spark, folder)
        create_directory(spark, f"{folder}/payloads-{get_shuffle_partitions(spark)}")
        archive = cls(spark, folder)
        archive.add(records)
        return archive

    @property
    def heads(self) -> DataFrame:
        """The ``head``, ``address`` and ``payload_bytes`` of every record."""
        return self._heads.read()

    @property
    def payloads(self) -> DataFrame:
        """The ``address``, ``witness`` (a secondary checksum) and ``payload`` of every distinct payload."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def add(self, records: DataFrame) -> None:
        """Append all ``head`` and ``payload`` rows, including duplicates. Nulls are stored as empty bytes.

        Each task deduplicates its payloads before the shuffle, and payloads already stored are skipped.
        The write fails if payloads with the same address have different checksums. Headers are appended
        last and atomically, so a failed call adds no records and is safe to retry. Assumes a single writer.
        """
        head, payload = (coalesce(name, lit(b"")) for name in ("head", "payload"))
        rows = records.select(
            head.alias("head"),
            payload.alias("payload"),
            _address(payload).alias("address"),
        )
        checksum = xxhash64(length("payload"), "payload")
        deduplicated = rows.groupBy("address").agg(
            F.min(checksum).alias("witness"),
            F.max(checksum).alias("other"),
            first("payload").alias("payload"),
        )
        stored = self.payloads.select("address", col("witness").alias("stored"))
        checksums_match = least("witness", "stored") == greatest("other", "stored")
        collision_error = _raise_address_error("different payloads have the address ")
        is_new = when(checksums_match, col("stored").isNull()).otherwise(
            collision_error
        )
        new_payloads = deduplicated.join(stored, "address", "left").filter(is_new)
        with eager_shuffle_cleanup(self._spark):
            new_payloads.select("address", "witness", "payload").write.insertInto(
                self._table
            )
        self._heads.append(rows.withColumn("payload_bytes", length("payload")))

    def records(self) -> DataFrame:
        """Return the original records, byte for byte. A missing payload or an address mismatch fails the read."""
        return self._with_payloads(self.heads)

    def deduplicated_records(
        self, precedence: Column, min_payload_bytes: int = 0
    ) -> DataFrame:
        """Return the records, keeping one canonical response per payload and converting the rest to revisits of it.

        The canonical response has the highest ``precedence`` (an expression over ``head``; nulls rank lowest),
        with ties going to the highest record id. Its exact duplicates are left unchanged, as are records of
        other types, without an id, or with a payload smaller than ``min_payload_bytes``.
        """
        record_id = extract_header_field("WARC-Record-ID")
        meets_min_size = col("payload_bytes") >= min_payload_bytes
        candidate_id = when(
            (extract_header_field("WARC-Type") == "response") & meets_min_size,
            record_id,
        )
        heads = self.heads.withColumn("contender", candidate_id)
        canonical_id = F.max(struct(precedence.alias("precedence"), "contender"))[
            "contender"
        ]
        canonical = (
            heads.filter(col("contender").isNotNull())
            .groupBy("address")
            .agg(canonical_id.alias("winner"))
        )
        with_canonical = stage(salted_join(heads, canonical, "address", "left"))

        is_revisit = coalesce(col("contender") != col("winner"), lit(False))
        revisits = with_canonical.filter(is_revisit).select(
            build_revisit_header(col("winner")), lit(b"")
        )
        return self._with_payloads(with_canonical.filter(~is_revisit)).union(revisits)

    def _with_payloads(self, heads: DataFrame) -> DataFrame:
        """Join headers to the bucketed payload table, using a salted join for hot addresses."""
        heads = heads.select("head", "address")
        payloads = self.payloads
        hot = HotKeys.count(heads, "address")
        joined = heads.filter(~hot.is_hot).join(payloads, "address", "left")
        if hot.salts:
            joined = joined.unionByName(
                hot.join(heads.filter(hot.is_hot), payloads.filter(hot.is_hot), "left")
            )
        is_intact = _address(col("payload")) == col("address")
        payload = when(is_intact, col("payload")).otherwise(
            _raise_address_error("the archive has no intact payload for ")
        )
        return joined.select("head", payload.alias("payload"))


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _raise_address_error(message: str) -> Column:
    return raise_error(concat(lit(message), lower(F.hex("address"))))


def _register_payload_table(spark: SparkSession, location: str) -> str:
    """Register the payloads at ``location`` in the catalog if needed, and return the table name."""
    name = f"payloads_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
    bucket_count = int(location.rpartition("-")[2])
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} (address binary, witness long, payload binary)
        USING parquet OPTIONS (compression 'zstd')
        CLUSTERED BY (address) INTO {bucket_count} BUCKETS LOCATION {{location}}""",
        location=location,
    )
    return name
