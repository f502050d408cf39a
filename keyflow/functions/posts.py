"""Column functions over post records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow import schemas

HOUR_MS = 3_600_000
ENVELOPE_COLUMNS = ["topic", "partition", "offset"]


def post_schema(fields: list[str] | None = None) -> T.StructType:
    """The post schema, or only the listed fields (``"Text"``, ``"User.Name"``, ...)."""
    if fields is None:
        return schemas.POST
    top: dict[str, list[str] | None] = {}
    for f in fields:
        head, _, rest = f.partition(".")
        if rest:
            if top.get(head, []) is not None:
                top.setdefault(head, []).append(rest)
        else:
            top[head] = None
    out = []
    for field in schemas.POST.fields:
        if field.name not in top:
            continue
        sub = top[field.name]
        if sub is None or not isinstance(field.dataType, T.StructType):
            out.append(field)
        else:
            out.append(T.StructField(field.name, T.StructType([x for x in field.dataType.fields if x.name in sub])))
    return T.StructType(out)


def decode_post(value: Column | str, fail_fast: bool = False, fields: list[str] | None = None) -> Column:
    """Decode UTF-8 JSON post bytes with the fixed post schema (or the listed fields).

    Unknown fields are ignored and names match case-sensitively. With
    ``fail_fast`` a value that is not JSON fails the job; otherwise it decodes to
    null.
    """
    options = {"mode": "FAILFAST"} if fail_fast else {}
    value = F.col(value) if isinstance(value, str) else value
    return F.from_json(value.cast("string"), post_schema(fields), options)


def with_posts(envelope: DataFrame, fail_fast: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Envelope rows with the decoded post as column ``post``.

    The value is parsed once per record. Decoding sits in a generator, which
    filters on post fields cannot be pushed below; pushed below a projection they
    would each re-parse the JSON text. ``fields`` limits decoding to what a job
    reads, which skips building the rest of the record.
    """
    decoded = F.inline(F.array(F.struct(decode_post("value", fail_fast, fields).alias("post"))))
    return envelope.select("*", decoded)


def hour_key(ms: Column | str) -> Column:
    """Floor epoch milliseconds to the UTC hour (a true floor), as a decimal string."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return (ms - F.pmod(ms, F.lit(HOUR_MS))).cast("string")


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """True when the lower-cased text contains the lower-cased keyword.

    A null text never matches.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.lower(text).contains(keyword.lower()), F.lit(False))



def _with_defaults_user(user: Column) -> Column:
    fields = []
    for f in schemas.USER.fields:
        c = user[f.name]
        if f.dataType.typeName() == "integer":
            c = F.coalesce(c, F.lit(0))
        elif f.dataType.typeName() == "boolean":
            c = F.coalesce(c, F.lit(False))
        fields.append(c.alias(f.name))
    return F.when(user.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def with_defaults(post: Column) -> Column:
    """Apply the record defaults of the post model to a decoded post.

    Missing ints become 0 and missing booleans false, at every level; a missing or
    null hashtag list becomes empty. Nullable fields (ids, times, text, the user
    object) stay null. A null post stays null.
    """
    fields = []
    for f in schemas.POST.fields:
        c = post[f.name]
        if f.name == "User":
            c = _with_defaults_user(c)
        elif f.name == "HashtagEntities":
            c = F.transform(
                F.coalesce(c, F.array().cast(f.dataType)),
                lambda h: F.struct(
                    h["Text"].alias("Text"),
                    F.coalesce(h["Start"], F.lit(0)).alias("Start"),
                    F.coalesce(h["End"], F.lit(0)).alias("End"),
                ),
            )
        elif f.dataType.typeName() == "integer":
            c = F.coalesce(c, F.lit(0))
        elif f.dataType.typeName() == "boolean":
            c = F.coalesce(c, F.lit(False))
        fields.append(c.alias(f.name))
    return F.when(post.isNull(), F.lit(None)).otherwise(F.struct(*fields))
