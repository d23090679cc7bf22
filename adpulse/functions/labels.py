"""Label values of the reports and device tags.

These strings are data: they are kept byte for byte, including inner and
trailing spaces.  其他 means "other", 未知 "unknown", 手机 "phone" and 平板
"tablet".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "其他"
UNKNOWN = "未知"

# Report label of devicetype: 1 phone, 2 tablet.
DEVICE_TYPE_LABELS = {1: "手机", 2: "平板"}
# Report label of client (operating system).
OS_LABELS = {1: "Android", 2: "IOS", 3: "WindowsMobile"}

# Device-tag labels of client, networkmannerid and ispid, and their defaults.
CLIENT_TAGS = {1: "Android D00010001", 2: "IOS D00010002", 3: "WinPhone D00010003"}
CLIENT_TAG_OTHER = "其他 D00010004"
NETWORK_TAGS = {1: "WIFI D00020001", 2: "4G D00020002", 3: "3G D00020003", 4: "2G D00020004"}
NETWORK_TAG_OTHER = "D00020005"
CARRIER_TAGS = {1: "移 动 D00030001", 2: "联 通 D00030002 ", 3: "电 信 D00030003"}
CARRIER_TAG_OTHER = "D00030004"


def code_label(code: Column, mapping: dict, otherwise: str) -> Column:
    """Map an integer code to its label; unlisted codes and NULL give
    ``otherwise``."""
    expr = None
    for key, label in mapping.items():
        expr = (F.when(code == key, F.lit(label)) if expr is None
                else expr.when(code == key, F.lit(label)))
    return expr.otherwise(F.lit(otherwise))
