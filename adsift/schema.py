"""Fixed schemas of the ad-exchange log and of the reports built from it.

The cleaned ad log has 85 positional fields.  The cleaning job types raw text
lines by these names and types, and every report and profile job reads the
typed table back with them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 ad-log fields in positional order, with their type codes:
# s = string, i = 32-bit int, d = double.
AD_EVENT_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"),
    ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"),
    ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"), ("uuid", "s"),
    ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("longtitute", "s"), ("lat", "s"), ("provincename", "s"), ("cityname", "s"),
    ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"), ("district", "s"),
    ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"),
    ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"),
    ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"), ("ah", "i"),
    ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"),
    ("iptype", "i"), ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"), ("tagid", "s"),
    ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
]

AD_EVENT_WIDTH = len(AD_EVENT_FIELDS)

_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

AD_EVENT_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[code], True) for name, code in AD_EVENT_FIELDS]
)

# Positions (0-based) of the numeric fields, which the strict cleaner validates.
INT_POSITIONS = [i for i, (_, c) in enumerate(AD_EVENT_FIELDS) if c == "i"]
DOUBLE_POSITIONS = [i for i, (_, c) in enumerate(AD_EVENT_FIELDS) if c == "d"]
NUMERIC_POSITIONS = sorted(INT_POSITIONS + DOUBLE_POSITIONS)

# Device-id columns in the priority order used to pick a user id: the five raw
# ids, then their md5 forms, then their sha1 forms.
USER_ID_PRIORITY = [
    "imei", "idfa", "mac", "androidid", "openudid",
    "imeimd5", "idfamd5", "macmd5", "androididmd5", "openudidmd5",
    "imeisha1", "idfasha1", "macsha1", "androididsha1", "openudidsha1",
]

# The nine KPI columns of every report, in output order.  The first seven are
# event counts (bigint), the last two money sums (double).
KPI_COUNT_COLUMNS = [
    "orig_req", "val_req", "adv_req", "bidding", "bid_succ", "adv_display", "adv_cli",
]
KPI_MONEY_COLUMNS = ["adv_consum", "adv_costs"]
KPI_COLUMNS = KPI_COUNT_COLUMNS + KPI_MONEY_COLUMNS

PROFILE_TAGS_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("tag", T.StringType(), True),
        T.StructField("weight", T.LongType(), True),
    ]),
    True,
)
