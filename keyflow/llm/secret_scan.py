"""Find and remove credentials in whole texts with column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, a cheap pattern that every match needs, the pattern, the group judged by length, its least length
KINDS = [
    ("assign", r"(?i)(?:passw|secret|token|api_?key)",
     r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", "AKIA", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16}", r"[0-9a-f]+", 0, 16),
]
CANDIDATE = r"[A-Za-z0-9+/_=-]+"
LEAST_CANDIDATE = 20
LAST_BIN = 300

BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567="
HEX = "0123456789abcdef"
# pattern, letters in order, how many; the first that fits a string is its encoding, else base64
ENCODINGS = [
    ("^[0-9]+$", "0123456789", 10),
    ("^(?i:[0-9a-f]+)$", HEX, 16),
    ("^[A-Z2-7]+=*$", BASE32, 32),
    ("^(?=.*[0-9])(?:[a-z0-9]+|[A-Z0-9]+)$", "abcdefghijklmnopqrstuvwxyz0123456789", 36),
    ("^[A-Za-z0-9]+$", BASE64[:62], 62),
]

SPANS = "array<struct<start:int,end:int,token:string>>"


def match_spans(text: Column, gate: str, pattern: str, group: int, least: int) -> Column:
    """The leftmost non-overlapping matches, as (start, end, token) in code points from 0.

    A match counts if ``group`` has ``least`` code points. What lies between the matches is
    what ``split`` leaves, so running lengths of both give the positions. Texts without the
    ``gate`` pattern aren't matched at all.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("token"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["token"].alias("token"))
        kept = F.length(part["token"]) >= least
        return F.struct(
            end.alias("at"),
            F.when(kept, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"),
        )

    none = F.array().cast(SPANS)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda state: state["found"])
    return F.when(text.rlike(gate), spans).otherwise(none)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def randomness(token: Column) -> Column:
    """How likely a random string of the token's encoding is to look at most this even, from 0 to 1.

    The encoding is the first of ``ENCODINGS`` that fits, as a key of few kinds of letters would look
    uneven among all 64. Words without digits are no keys of 36 letters. Three tests look at
    the token under it: chi-squared uniformity of its letters, runs above and below the
    middle of the alphabet, and correlation between neighbours. Their squared normal scores
    add up to a chi-squared value with three degrees of freedom, whose upper tail is the result.
    """
    alphabet, letters = F.lit(BASE64), F.lit(64.0)
    for pattern, own, size in reversed(ENCODINGS):
        alphabet = F.when(token.rlike(pattern), own).otherwise(alphabet)
        letters = F.when(token.rlike(pattern), float(size)).otherwise(letters)
    text = F.when(letters.isin(16.0, 36.0), F.lower(token)).otherwise(token)
    codes = F.transform(F.split(text, ""), lambda c: F.instr(alphabet, c).cast("double"))

    def judge(x: Column) -> Column:  # x has the codes, the alphabet's size and the token's length
        n, a, v = x["n"], x["letters"], x["codes"]
        squares = _total(F.transform(F.array_distinct(v), lambda c: F.pow(F.size(F.filter(v, lambda d: d == c)), 2.0)))
        uneven = F.greatest(F.sqrt(2 * F.greatest(a * squares / n - n, F.lit(0.0))) - F.sqrt(2 * a - 3), F.lit(0.0))
        pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda p, q: F.struct(p.alias("p"), q.alias("q")))
        high = F.size(F.filter(v, lambda c: c > a / 2)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["p"] > a / 2) != (p["q"] > a / 2)))
        expected = 1 + 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.05)))
        mean = _total(v) / n
        around = _total(F.transform(v, lambda c: F.pow(c - mean, 2.0)))
        follow = _total(F.transform(pairs, lambda p: (p["p"] - mean) * (p["q"] - mean))) / F.greatest(around, F.lit(1e-9))
        total = F.pow(uneven, 2.0) + F.pow((runs - expected) / spread, 2.0) + F.pow(follow * F.sqrt(n), 2.0)
        # Wilson and Hilferty's cube root makes the sum nearly normal; a logistic curve gives its tail.
        z = (F.pow(total / 3, 1 / 3) - (1 - 2 / 27)) / (2 / 27) ** 0.5
        return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * F.pow(z, 3.0), F.lit(700.0))))

    facts = F.struct(codes.alias("codes"), letters.alias("letters"), F.length(token).cast("double").alias("n"))
    return F.element_at(F.transform(F.array(facts), judge), 1)


def _bin(token: Column) -> Column:
    """Twentieths of a power of ten by which the token's randomness is below 1."""
    return F.least(F.floor(-F.log10(F.greatest(randomness(token), F.lit(1e-300))) * 20), F.lit(LAST_BIN)).cast("int")


def _size_class(token: Column) -> Column:
    return F.floor(F.log2(F.length(token))).cast("int")


def ruled_out(bins: list[tuple[int, int, int]], false_rate: float) -> dict[int, int]:
    """Benjamini and Hochberg's cut for each length class: the lowest bin whose strings aren't random.

    ``bins`` has (length class, bin, strings), where bin b holds probabilities of at most 10^(-b/20).
    """
    cuts = {}
    for size in {b[0] for b in bins}:
        own = sorted(((b, n) for s, b, n in bins if s == size), reverse=True)
        tests, rank = sum(n for _, n in own), 0
        for b, n in own:
            rank += n
            if 10 ** (-b / 20) <= false_rate * rank / tests:
                cuts[size] = b
    return cuts


def scan_secrets(docs: DataFrame, column: str = "secrets", false_rate: float = 0.05) -> DataFrame:
    """Add to every document a struct of ``assign``, ``access``, ``hex`` and ``random``, arrays of (start, end, token).

    The first three match fixed patterns. ``random`` holds other strings of 20 or more
    base64 letters that pass for random: every such string in the corpus is tested, and
    Benjamini and Hochberg's procedure, run for each length class by itself because long
    strings are easier to tell apart, rules out ordinary text while at most ``false_rate`` of
    what it rules out is random. Positions are code points from 0, ends exclusive.
    A null or empty text has no spans. All rows and other columns of ``docs`` stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    candidates = match_spans(text, f"{CANDIDATE[:-1]}{{{LEAST_CANDIDATE}}}", CANDIDATE, 0, LEAST_CANDIDATE)
    size, bin_ = _size_class(F.col("span.token")), _bin(F.col("span.token"))
    tested = docs.select(F.explode(candidates).alias("span")).groupBy(size.alias("size"), bin_.alias("bin")).count()
    cuts = ruled_out([tuple(row) for row in tested.collect()], false_rate)  # 301 bins for each power of two at most

    def random(span: Column) -> Column:
        cut = F.lit(LAST_BIN + 1)
        for size, lowest in cuts.items():
            cut = F.when(_size_class(span["token"]) == size, lowest).otherwise(cut)
        return _bin(span["token"]) < cut

    fixed = {kind: match_spans(text, *rest) for kind, *rest in KINDS}
    return docs.withColumn(column, F.struct(*[
        spans.alias(kind) for kind, spans in (fixed | {"random": F.filter(candidates, random)}).items()]))


def remove_secrets(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, and spans that overlap as one, replaced by ``mark``."""

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        marked = F.concat(state["text"], before, F.lit(mark))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], marked).otherwise(state["text"]).alias("text"),
        )

    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, step, rest)).otherwise(text)
