"""Lake configuration and session settings."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Names and prefixes of the lake as deployed: database, the two tables and
# the storage prefix of each layer.
DEFAULT_DATABASE = "onboarding"
DEFAULT_RAW_TABLE = "raw_messages_json"
DEFAULT_CURATED_TABLE = "curated_messages_parquet"
DEFAULT_RAW_PREFIX = "raw/messages"
DEFAULT_CURATED_PREFIX = "curated/messages"
DEFAULT_RESULTS_PREFIX = "query-results"

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _norm_prefix(prefix: str) -> str:
    return prefix.strip().strip("/")


@dataclass(frozen=True)
class LakeConfig:
    """Where the lake lives and what its tables are called.

    ``root`` is a URI or path shared by every executor (for example an object
    store bucket or a cluster file system). Prefixes are relative to it;
    leading and trailing slashes are ignored.
    """

    root: str
    database: str = DEFAULT_DATABASE
    raw_table: str = DEFAULT_RAW_TABLE
    curated_table: str = DEFAULT_CURATED_TABLE
    raw_prefix: str = DEFAULT_RAW_PREFIX
    curated_prefix: str = DEFAULT_CURATED_PREFIX
    results_prefix: str = DEFAULT_RESULTS_PREFIX
    quarantine_prefix: str = "quarantine"
    dead_letter_prefix: str = "dead-letters"
    state_prefix: str = "_state"
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self):
        for name in (self.database, self.raw_table, self.curated_table):
            if not _IDENT.match(name):
                raise ValueError(f"not a plain identifier: {name!r}")

    def path(self, *parts: str) -> str:
        base = self.root.rstrip("/")
        rest = "/".join(_norm_prefix(p) for p in parts if _norm_prefix(p))
        return f"{base}/{rest}" if rest else base

    @property
    def raw_path(self) -> str:
        return self.path(self.raw_prefix)

    @property
    def curated_path(self) -> str:
        return self.path(self.curated_prefix)

    @property
    def results_path(self) -> str:
        return self.path(self.results_prefix)

    def quarantine_path(self, name: str) -> str:
        return self.path(self.quarantine_prefix, name)

    def dead_letter_path(self, name: str = "messages") -> str:
        return self.path(self.dead_letter_prefix, name)

    def state_path(self, name: str) -> str:
        return self.path(self.state_prefix, name)

    @property
    def raw_fqn(self) -> str:
        return f"`{self.database}`.`{self.raw_table}`"

    @property
    def curated_fqn(self) -> str:
        return f"`{self.database}`.`{self.curated_table}`"


def configure_session(spark: SparkSession) -> None:
    """Settings every job relies on.

    Times are UTC (day keys and ISO text are UTC by definition); a repeated
    JSON key keeps its last value, both in variants and in maps.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session that names none gets a fresh local folder,
    set as its checkpoint directory. On a cluster that would be lost data, so
    it is refused there.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        found = tempfile.mkdtemp(prefix="msglake-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, under the shared folder."""
    return f"{shared_dir(spark)}/msglake-runs/{label}-{uuid.uuid4().hex[:12]}"


def run_lake(spark: SparkSession, label: str) -> LakeConfig:
    """A fresh, empty lake with its own database, for one run."""
    root = work_dir(spark, label)
    db = f"{DEFAULT_DATABASE}_{root.rsplit('-', 1)[-1]}"
    return LakeConfig(root=root, database=db)
