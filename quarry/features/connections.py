"""Layout of captured network connection records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import all_not_null, double_array

# The 34 continuous connection features, in names-file order.
CONTINUOUS = [
    "duration", "src_bytes", "dst_bytes", "wrong_fragment", "urgent", "hot",
    "num_failed_logins", "num_compromised", "root_shell", "su_attempted",
    "num_root", "num_file_creations", "num_shells", "num_access_files",
    "num_outbound_cmds", "count", "srv_count", "serror_rate", "srv_serror_rate",
    "rerror_rate", "srv_rerror_rate", "same_srv_rate", "diff_srv_rate",
    "srv_diff_host_rate", "dst_host_count", "dst_host_srv_count",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
]

# The symbolic columns one-hot encoded by the mixed intrusion classifier.
MIXED_SYMBOLIC = ["protocol_type", "service", "flag", "land"]

# The 24 numeric columns of the mixed classifier: the traffic sizes and counts
# plus the 17 rate and destination-host columns.
MIXED_NUMERIC = [
    "duration", "src_bytes", "dst_bytes", "wrong_fragment", "urgent", "count",
    "srv_count",
] + CONTINUOUS[CONTINUOUS.index("serror_rate"):]

NORMAL = "normal."


def connection_vectors(records: DataFrame, keep=("conn_id", "label")) -> DataFrame:
    """Records whose 34 continuous columns are all set, with ``features`` the
    34 values as doubles in names-file order."""
    return records.where(all_not_null(CONTINUOUS)).select(
        *keep, double_array(CONTINUOUS).alias("features")
    )


def attack_target(label: str = "label"):
    """1.0 for any traffic class other than normal, else 0.0."""
    return F.when(F.col(label) == NORMAL, 0.0).otherwise(1.0)
