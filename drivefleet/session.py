"""Session settings and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins, coalesces
# small shuffle partitions and splits skewed ones at run time; UTC keeps dates stable;
# streaming state lives in RocksDB so per-drive state can outgrow executor memory;
# the web UI stays off for batch runs (pass spark.ui.enabled=true to watch a job).
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Target bytes per scan split and per post-shuffle partition: large enough that a 100 TB
# input plans a few hundred thousand tasks, small enough to sort and aggregate in memory.
PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partition count for ``input_bytes`` of input: one partition per
    ``partition_bytes``, at least 8. Adaptive execution then coalesces small ones."""
    return max(8, -(-input_bytes // partition_bytes))


def build_session(
    app_name: str = "drivefleet", master: str | None = None, input_bytes: int | None = None, **conf: str
) -> SparkSession:
    """Create or reuse a session with ``RECOMMENDED_CONF`` plus ``conf`` (keys with dots as usual).

    With ``input_bytes`` (the size of the tables a job reads), scans split into
    ``PARTITION_BYTES`` pieces and shuffles start with ``shuffle_partitions_for`` partitions,
    which adaptive execution coalesces toward the same size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = {}
    if input_bytes:
        sizing = {
            "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
            "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        }
    for key, value in {**RECOMMENDED_CONF, **sizing, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables or stream checkpoints put them
    here, so they survive the loss of any executor. When it is unset, a session that runs
    in one local process gets a temporary folder; on a cluster this raises.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="drivefleet-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder every executor can reach")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output named ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
