"""Find and mask personal data with column expressions only.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for bank accounts) and
digit counts confirm them, and words right before a span raise its score. Positions come
from the text between matches, added up inside the row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A span counts from this score on.
MIN_SCORE = 0.5
#: Characters before a span that are searched for context words.
CONTEXT_CHARS = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _any_match(match: Column) -> Column:
    return F.lit(True)


def valid_ip(match: Column) -> Column:
    """All parts are at most 255; leading zeros don't count."""
    part = lambda p: F.regexp_replace(p, "^0+", "")
    return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3)
                    & (F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))


def valid_card(match: Column) -> Column:
    """12 to 19 digits that pass the Luhn check."""
    backwards = F.split(F.reverse(_digits(match)), "")
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.transform(backwards, lambda c, i: doubled(F.coalesce(c.try_cast("int"), F.lit(0)), i)),
                        F.lit(0), lambda a, x: a + x)
    return F.when(F.length(_digits(match)).between(12, 19), total % 10 == 0).otherwise(False)


def valid_phone(match: Column) -> Column:
    """9 to 15 digits."""
    return F.length(_digits(match)).between(9, 15)


def valid_iban(match: Column) -> Column:
    """15 to 34 characters whose rearranged number leaves 1 when divided by 97."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    step = lambda a, c: F.when(c.rlike("^[0-9]$"), (a * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97).when(
        c != "", (a * 100 + F.ascii(c) - 55) % 97).otherwise(a)
    return F.when(F.length(plain).between(15, 34), F.aggregate(turned, F.lit(0), step) == 1).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes it, confirms it, and speaks for it nearby."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


#: In reporting order. Possessive quantifiers and look-behinds only spare needless retries on
#: long runs. The first four kinds stand on their own; a bare hexadecimal secret or an id
#: number needs a context word.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         _any_match, 0.8, r"(?i)e-?mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", valid_ip, 0.6, r"(?i)\bip\b|address|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", valid_card, 0.7, r"(?i)card|visa|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", valid_phone, 0.6, r"(?i)phone|call|tel\b"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", valid_iban, 0.8, r"(?i)iban|account"),
    Kind("access_key", r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])", _any_match, 0.8, r"(?i)key"),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-f]{16,128}(?![A-Za-z0-9])", _any_match, 0.3,
         r"""(?i)(?:token|password|passwd|secret|api[_-]?key)["'\s:=]*$"""),
    Kind("id_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _any_match, 0.3, r"(?i)\bssn\b|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def running_sum(values: Column) -> Column:
    """Inclusive running sums of an array, in log2(n) passes over it."""
    steps = F.filter(F.array(*[F.lit(2**k) for k in range(31)]), lambda k: k < F.size(values))
    return F.aggregate(steps, values, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.when(i >= k, F.coalesce(F.get(sums, i - k), F.lit(0))).otherwise(F.lit(0))))


def _proposals(docs: DataFrame, text: Column, kinds: tuple[Kind, ...]) -> DataFrame:
    """Add per kind the matches and the text between them, the latter only where it matched."""
    found = docs.withColumns({f"_{k.name}_found": F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for k in kinds})
    return found.withColumns({
        f"_{k.name}_between": F.when(F.size(f"_{k.name}_found") > 0, F.split(text, k.pattern, -1)) for k in kinds})


def _score(kind: Kind, match: Column, before: Column) -> Column:
    near = F.right(before, F.lit(CONTEXT_CHARS)).rlike(kind.context)
    return F.when(kind.valid(match), F.lit(kind.score) + F.when(near, 0.2).otherwise(0.0)).otherwise(0.0)


def _spans(order: int, kind: Kind) -> Column:
    """Confirmed spans of one kind. Arrays are zipped so that each is computed once a row."""
    found = F.col(f"_{kind.name}_found")
    before = F.slice(F.col(f"_{kind.name}_between"), 1, F.size(found))
    pairs = F.zip_with(found, before, lambda m, b: F.struct(m.alias("match"), b.alias("before")))
    ends = running_sum(F.zip_with(found, before, lambda m, b: F.length(m) + F.length(b)))
    spans = F.zip_with(pairs, ends, lambda p, end: F.struct(
        (end - F.length(p["match"])).alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
        F.lit(kind.name).alias("kind"), _score(kind, p["match"], p["before"]).alias("score")))
    return F.when(F.size(found) > 0, F.filter(spans, lambda s: s["score"] >= MIN_SCORE)).otherwise(
        F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string,score:double>>"))


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace the text column by ``spans``: start, end (exclusive, in code points), kind, score.

    Spans are sorted by start, then in the order of ``kinds``. Matches of one kind never overlap;
    those of different kinds may. A null text counts as empty and has no spans. Rows are kept as
    they are, repeated ones too; a column named ``spans`` is replaced.
    """
    keep = [c for c in docs.columns if c not in (text, "spans")]
    rows = _proposals(docs.select(*keep, F.coalesce(text, F.lit("")).alias("_text")), F.col("_text"), kinds)
    per_kind = rows.select(*keep, *[_spans(i, k).alias(f"_{k.name}") for i, k in enumerate(kinds)])
    return per_kind.select(*keep, F.array_sort(F.concat(*[F.col(f"_{k.name}") for k in kinds])).alias("spans"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _masked(text: Column, kind: Kind) -> Column:
    mark = lambda match, before: F.concat(
        before, F.when(_score(kind, match, before) >= MIN_SCORE, F.lit(f"[{kind.name}]")).otherwise(match))
    rebuilt = lambda found: lambda between: F.concat(
        F.array_join(F.zip_with(found, F.slice(between, 1, F.size(found)), mark), ""), F.element_at(between, -1))
    return _let(text, lambda t: _let(F.regexp_extract_all(t, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, _let(F.split(t, kind.pattern, -1), rebuilt(found))).otherwise(t)))


def mask_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Write ``[kind]`` over each confirmed span of the text; all other columns and rows stay.

    Kinds are masked one after another, those with the most specific patterns first. A null
    text stays null.
    """
    masked = F.col(text)
    for kind in sorted(kinds, key=lambda k: k.name in BASE_KINDS[1:]):
        masked = _masked(masked, kind)
    return docs.withColumn(text, masked)
