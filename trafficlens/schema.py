"""Column names and constants of the subscriber-classification data model."""

# The eight traffic attributes that become tokens, in table order.
FEATURES = (
    "app_thr_id",
    "gi_xdr_protocol_id",
    "gi_xdr_dest_ip",
    "gi_xdr_url_host",
    "gi_xdr_app_id",
    "gi_xdr_trans_proto",
    "gi_proto_info_ua",
    "gi_proto_info_ua_content",
)

# The 13 text columns of a catalog line, in delivery-file order.
CATALOG_COLUMNS = (
    "imeitac",
    "marketingname",
    "manufacturer",
    "band",
    "brand",
    "model",
    "os",
    "nfc_enabled",
    "bluetooth_enabled",
    "wlan_enabled",
    "device_type",
    "m2m_or_human2",
    "m2m_or_human1",
)

# Prefix lengths tried when matching an IMEI to a catalog TAC, longest first.
PREFIX_LENGTHS = (8, 7, 6)

# The 14 columns of a shaped session.
SESSION_COLUMNS = (
    ("imsi", "imei") + tuple(f"imei_{n}" for n in PREFIX_LENGTHS) + FEATURES + ("product",)
)

LABEL = "m2m_or_human"
PREFERRED_LABEL = "m2m_or_human2"
FALLBACK_LABEL = "m2m_or_human1"

# Substrings that make the preferred label usable (case-sensitive).
LABEL_MARKERS = ("Human", "M2M")

# The two classes that get word-cloud reports.
REPORT_LABELS = ("Human", "M2M")

# Network tags of the two traffic feeds and the tables they are stored in.
FEED_TABLES = {"3G": "feed_3g", "4G": "feed_4g"}

# Matched sessions: the 14 session columns, the catalog line, the label and the tier tag.
MATCHED_COLUMNS = SESSION_COLUMNS + CATALOG_COLUMNS + (LABEL, "imei_match")

UNMATCHED_TIER = "UNMATCHED"


def tier_tag(length: int) -> str:
    """Tag of a matching round, such as '8C_MATCH' for 8-character prefixes."""
    return f"{length}C_MATCH"
