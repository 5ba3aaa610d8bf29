"""The ad log's fixed, positional layout and the constants that depend on it.

The log has 85 nullable fields, always in this order. Everything that reads or
writes the log (both raw-text parsers, the typed Parquet table, the quality
report) is built from this one declaration.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 fields in log order, with their types.
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"), ("uuid", "string"),
    ("device", "string"), ("client", "int"), ("osversion", "string"), ("density", "string"),
    ("pw", "int"), ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"), ("ispname", "string"),
    ("networkmannerid", "int"), ("networkmannername", "string"), ("iseffective", "int"),
    ("isbilling", "int"), ("adspacetype", "int"), ("adspacetypename", "string"),
    ("devicetype", "int"), ("processnode", "int"), ("apptype", "int"), ("district", "string"),
    ("paymode", "int"), ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"), ("cnywinprice", "double"),
    ("imei", "string"), ("mac", "string"), ("idfa", "string"), ("openudid", "string"),
    ("androidid", "string"), ("rtbprovince", "string"), ("rtbcity", "string"),
    ("rtbdistrict", "string"), ("rtbstreet", "string"), ("storeurl", "string"),
    ("realip", "string"), ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"), ("idfamd5", "string"),
    ("openudidmd5", "string"), ("androididmd5", "string"), ("imeisha1", "string"),
    ("macsha1", "string"), ("idfasha1", "string"), ("openudidsha1", "string"),
    ("androididsha1", "string"), ("uuidunknow", "string"), ("userid", "string"),
    ("iptype", "int"), ("initbidprice", "double"), ("adpayment", "double"),
    ("agentrate", "double"), ("lomarkrate", "double"), ("adxrate", "double"),
    ("title", "string"), ("keywords", "string"), ("tagid", "string"),
    ("callbackdate", "string"), ("channelid", "string"), ("mediatype", "int"),
]

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
FIELD_COUNT = len(LOG_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_FIELDS]
)

# DDL form of the same schema, used by from_csv.
LOG_DDL = ", ".join(f"`{name}` {kind}" for name, kind in LOG_FIELDS)

# Device identity columns in priority order, each with the prefix its value gets.
# The sha1 digest of androidid deliberately shares the prefix of imeisha1.
IDENTITY_PRIORITY: list[tuple[str, str]] = [
    ("imei", ""), ("imeimd5", "IMD:"), ("imeisha1", "IMS:"),
    ("idfa", "ID:"), ("idfamd5", "IDM:"), ("idfasha1", "IDS:"),
    ("mac", "MAC:"), ("macmd5", "MACM:"), ("macsha1", "MACS:"),
    ("androidid", "AD:"), ("androididmd5", "ADM:"), ("androididsha1", "IMS:"),
    ("openudid", "OP:"), ("openudidmd5", "OPM:"), ("openudidsha1", "OPS:"),
]
IDENTITY_COLUMNS: list[str] = [c for c, _ in IDENTITY_PRIORITY]

# The same order with the shared prefix corrected, for callers who opt into normalisation.
IDENTITY_PRIORITY_NORMALIZED: list[tuple[str, str]] = [
    (c, "ADS:" if c == "androididsha1" else p) for c, p in IDENTITY_PRIORITY
]

# Names of the eleven funnel metrics in report order.
FUNNEL_METRICS: list[str] = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions",
    "clicks", "billed_impressions", "billed_clicks", "dsp_spend", "dsp_cost",
]
