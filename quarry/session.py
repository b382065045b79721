"""Where jobs keep their durable state.

Jobs never pick machine-local scratch space.  Checkpoints go under the
folder the session names in ``spark.checkpoint.dir``; written tables go
under ``spark.quarry.output.dir`` or, when that is unset, a ``quarry``
folder inside the session's warehouse directory.  Both are shared storage
on a cluster.  Where a cluster has Spark's default warehouse, a folder on
one machine, the ``quarry`` folder is in the checkpoint directory instead.
A ``local-cluster`` master counts as a cluster: its executors are processes
of their own, which need not reach the folder that the session started in.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.quarry.output.dir"
# Version of the streaming jobs' state layout; a change starts fresh state.
STREAM_LAYOUT = "2"


def _strip(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write the tables they publish."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        warehouse = _strip(spark.conf.get("spark.sql.warehouse.dir"))
        if warehouse.endswith("/spark-warehouse") and warehouse.startswith(("file:", "/")) \
                and not re.match(r"local(\[|$)", spark.sparkContext.master):
            local, warehouse = warehouse, spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            if not warehouse:
                raise ValueError(f"{local} is a folder on one machine; name shared storage in {OUTPUT_CONF}, "
                                 "spark.sql.warehouse.dir or spark.checkpoint.dir")
        root = _strip(warehouse) + "/quarry"
    return _strip(root)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder of the session, stable across applications.

    Reads ``spark.checkpoint.dir``; without it, the context's checkpoint
    directory.  Only when neither is set does it fall back to a folder
    beside the published tables.  It also makes sure the context has a
    checkpoint directory, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(configured or output_root(spark) + "/_checkpoints")
        current = sc.getCheckpointDir()
    return _strip(configured) if configured else _strip(current)


def stream_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder of one streaming job over one set of inputs, in the checkpoint area.

    It holds the stream's checkpoint (``/state``) and the table the stream
    maintains (``/table``), so the two always travel together: a restart
    that finds the state also finds the output it describes.
    """
    digest = hashlib.sha1("\n".join([STREAM_LAYOUT, *inputs]).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/streams/{job}-{digest}"


def table_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """Location of a published table; inputs tell apart runs over other data."""
    if not inputs:
        return f"{output_root(spark)}/{name}"
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{name}-{digest}"
