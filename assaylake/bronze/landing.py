"""Ingest delivered files into Bronze, either skipping or replacing existing file names.

Deliveries are rows with a `body` column, or a directory listing from `sources.incoming`. File
names are always deduplicated first, so the cost of a run scales with the amount of new data.
"""

import logging
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.dedup import keep_first, keep_last
from assaylake.schemas import DELIVERY_ORDER, LAB_RAW_COLUMNS
from assaylake.session import materialize
from assaylake.sources.deliveries import FILE_COLUMNS, require_csv
from assaylake.sources.filesystem import place_files
from assaylake.sources.incoming import find_deliveries
from assaylake.sources.landed import LandedRecords
from assaylake.sources.stored import StoredTable

log = logging.getLogger(__name__)


def land_new_files(
    deliveries: DataFrame,
    target: str,
    feed: str,
    landed_records: DataFrame | None = None,
) -> DataFrame:
    """Write the CSV files for `feed` to `target/feed` unchanged, skipping existing file names.

    Files from a directory are copied directly, regardless of size. Row-based deliveries are
    appended to a table, so millions of small files stay cheap to list and scan. In both cases
    each file is written atomically. `landed_records` contains rows ingested into Bronze by other
    means; their `src_file` names also count as existing.

    Returns one row per incoming file with its `status` and the `landed_bytes` read back.
    """
    spark = deliveries.sparkSession
    bronze_path = f"{target}/{feed}"
    incoming = require_csv(deliveries, feed)
    new_files = keep_first(
        incoming.select(*FILE_COLUMNS), ["file_name"], DELIVERY_ORDER
    )
    try:
        new_files = new_files.join(
            find_deliveries(spark, bronze_path, feed), "file_name", "left_anti"
        )
    except FileNotFoundError:
        log.info("%s holds no files yet", bronze_path)
    if landed_records is not None:
        existing_names = landed_records.select(
            F.col("src_file").alias("file_name")
        ).distinct()
        new_files = new_files.join(existing_names, "file_name", "left_anti")
    new_files = materialize(new_files)
    new_deliveries = incoming.join(new_files, "drop_id", "left_semi")

    if "body" in incoming.columns:
        landed = StoredTable(spark, bronze_path).append(new_deliveries)
        landed = landed.withColumn("bytes", F.octet_length("body").cast("bigint"))
    else:
        place_files(new_deliveries.select("path", "file_name"), bronze_path)
        stored_files = find_deliveries(spark, bronze_path, feed).select(
            "file_name", "bytes"
        )
        landed = new_files.join(stored_files, "file_name")
    upload_count = new_files.count()
    log.info(
        "%s: %d uploaded, %d skipped",
        feed,
        upload_count,
        incoming.count() - upload_count,
    )

    file_sizes = landed.select("drop_id", F.col("bytes").alias("landed_bytes"))
    status = F.when(F.col("landed_bytes").isNull(), "skipped").otherwise("uploaded")
    return incoming.join(file_sizes, "drop_id", "left").select(
        "drop_id", "feed", "file_name", status.alias("status"), "landed_bytes"
    )


def upsert_files(
    deliveries: DataFrame, target: str, columns: Sequence[str] = LAB_RAW_COLUMNS
) -> DataFrame:
    """Upsert CSV files into the Bronze table at `target`, keeping the latest delivery per name.

    `columns` lists the feed's expected columns; values under other headers go to `other_cells`.
    Deliveries already in Bronze are not read again. A delivery with no usable records still
    removes earlier rows for its file name. Stored files are never rewritten.

    Returns the full Bronze table.
    """
    bronze = LandedRecords(deliveries.sparkSession, target)
    landed_count = bronze.land(deliveries, columns, keep_last, displaces=operator.ne)
    log.info("Landed %d new or changed files in %s", landed_count, target)
    return bronze.read()
