"""Schemas and code tables of the ad log and its companion inputs.

The ad log has 85 flat columns in a fixed order; a raw text line carries them by
position. Every other table of the platform (dictionary, stop words, geocode
answers, geo cache, profile store, offset ledger, message stream) is declared
here too, so no reader ever infers a schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 ad-log columns in file order, with their stored type
# ("s" string, "i" 32-bit int, "d" double).
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"), ("putinmodeltype", "i"),
    ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"), ("requestdate", "s"), ("ip", "s"),
    ("appid", "s"), ("appname", "s"), ("uuid", "s"), ("device", "s"), ("client", "i"), ("osversion", "s"),
    ("density", "s"), ("pw", "i"), ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"),
    ("cityname", "s"), ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"),
    ("networkmannername", "s"), ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"),
    ("adspacetypename", "s"), ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"),
    ("district", "s"), ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"),
    ("iswin", "i"), ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"), ("rtbcity", "s"),
    ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"), ("realip", "s"), ("isqualityapp", "i"),
    ("bidfloor", "d"), ("aw", "i"), ("ah", "i"), ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"),
    ("openudidmd5", "s"), ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"), ("iptype", "i"),
    ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"), ("lomarkrate", "d"), ("adxrate", "d"),
    ("title", "s"), ("keywords", "s"), ("tagid", "s"), ("callbackdate", "s"), ("channelid", "s"),
    ("mediatype", "i"),
]

LOG_WIDTH = len(LOG_FIELDS)

_SPARK_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

LOG_SCHEMA = T.StructType([T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_FIELDS])

# Device-id columns in the priority order used to pick a row's user ids, with
# the prefix each id carries: raw ids, then their md5 forms, then their sha1 forms.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"), ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"), ("idfasha1", "IDS"),
]

# Device tag labels, verbatim (spelling included): code -> label, then the
# label for any other code.
CLIENT_LABELS = {1: "Andiord D00010001", 2: "Ios D00010002", 3: "wp D00010003"}
CLIENT_OTHER = "其他 D00010004"
NETWORK_LABELS = {1: "WIFI D00020001", 2: "4G D00020002", 3: "3G D00020003", 4: "2G D00020004"}
NETWORK_OTHER = "其他 D00020005"
CARRIER_LABELS = {1: "移动 D00030001", 2: "联通 D00030002", 3: "电信 D00030003"}
CARRIER_OTHER = "其他"

# Report labels: device type (phone, tablet, other) and operating system.
DEVICE_TYPE_LABELS = {1: "手机", 2: "平板"}
DEVICE_TYPE_OTHER = "其他"
OS_LABELS = {1: "android", 2: "ios", 3: "wp"}
OS_OTHER = "其他"

# Country bounding box for located rows: longitude 73..135, latitude 3..54.
CHINA_BOX = (73.0, 135.0, 3.0, 54.0)

TAG_STRUCT = T.StructType([T.StructField("tag", T.StringType()), T.StructField("weight", T.LongType())])
TAG_LIST = T.ArrayType(TAG_STRUCT)

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("until_offset", T.LongType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.LongType())),
    T.StructField("day", T.StringType()),
])

GEO_CACHE_SCHEMA = T.StructType([
    T.StructField("geohash", T.StringType()),
    T.StructField("areas", T.ArrayType(T.StringType())),
])

FUNNEL_MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "spend", "cost",
]
