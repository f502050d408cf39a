"""Fixed schemas of the records keyflow reads and writes."""

from pyspark.sql import types as T

# The record envelope every topic table shares.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Extra envelope columns of the enrolment topic: the writing producer and whether the
# record was written inside a transaction.
ENROLMENT_ENVELOPE = T.StructType(
    ENVELOPE.fields
    + [
        T.StructField("producer_id", T.LongType()),
        T.StructField("producer_epoch", T.ShortType()),
        T.StructField("transactional", T.BooleanType()),
    ]
)

TXN_MARKERS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("producer_epoch", T.ShortType()),
        T.StructField("marker", T.StringType()),
    ]
)

HASHTAG = T.StructType(
    [
        T.StructField("Text", T.StringType()),
        T.StructField("Start", T.IntegerType()),
        T.StructField("End", T.IntegerType()),
    ]
)

USER = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("ScreenName", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("ContributorsEnabled", T.BooleanType()),
        T.StructField("ProfileImageURL", T.StringType()),
        T.StructField("DefaultProfileImage", T.BooleanType()),
        T.StructField("URL", T.StringType()),
        T.StructField("FollowersCount", T.IntegerType()),
        T.StructField("FriendsCount", T.IntegerType()),
        T.StructField("FavouritesCount", T.IntegerType()),
        T.StructField("UtcOffset", T.IntegerType()),
        T.StructField("Lang", T.StringType()),
        T.StructField("StatusesCount", T.IntegerType()),
        T.StructField("GeoEnabled", T.BooleanType()),
        T.StructField("Verified", T.BooleanType()),
        T.StructField("Translator", T.BooleanType()),
        T.StructField("ListedCount", T.IntegerType()),
        T.StructField("FollowRequestSent", T.BooleanType()),
    ]
)

# A post as carried by the post topic: UpperCamelCase names, matched case-sensitively.
POST = T.StructType(
    [
        T.StructField("CreatedAt", T.LongType()),
        T.StructField("Id", T.LongType()),
        T.StructField("Text", T.StringType()),
        T.StructField("Source", T.StringType()),
        T.StructField("Truncated", T.BooleanType()),
        T.StructField("Favorited", T.BooleanType()),
        T.StructField("Retweeted", T.BooleanType()),
        T.StructField("FavoriteCount", T.IntegerType()),
        T.StructField("User", USER),
        T.StructField("Retweet", T.BooleanType()),
        T.StructField("RetweetCount", T.IntegerType()),
        T.StructField("HashtagEntities", T.ArrayType(HASHTAG)),
    ]
)

# The 21 enrolment fields in CSV column order, with their JSON names and Spark types.
# The misspelt "establishmenGroup" is the wire name and is kept for compatibility.
ENROLMENT_FIELDS = [
    ("year", T.IntegerType()),
    ("schoolYear", T.StringType()),
    ("geographicLevel", T.StringType()),
    ("geographicUnit", T.StringType()),
    ("group", T.StringType()),
    ("establishmenGroup", T.StringType()),
    ("sector", T.StringType()),
    ("establishmentSector", T.StringType()),
    ("sex", T.StringType()),
    ("sexDesc", T.StringType()),
    ("studentCount", T.IntegerType()),
    ("dutStudents", T.StringType()),
    ("dutStudentsCount", T.DoubleType()),
    ("ingStudents", T.StringType()),
    ("ingStudentsCount", T.DoubleType()),
    ("freeData", T.StringType()),
    ("data", T.StringType()),
    ("secret", T.StringType()),
    ("secretData", T.StringType()),
    ("geoLevel", T.StringType()),
    ("geoLevelId", T.StringType()),
]
ENROLMENT_NAMES = [name for name, _ in ENROLMENT_FIELDS]
ENROLMENT = T.StructType([T.StructField(n, t) for n, t in ENROLMENT_FIELDS])
