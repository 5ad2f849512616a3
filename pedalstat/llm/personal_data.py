"""Personal data in documents, found by form and by learned context.

Addresses, numbers and cards of a plain form are found by their form and serve as
seeds. The words around them are patterns, and every token with a digit or an at
sign is an instance that some patterns surround; digit groups side by side, as in
a phone number, are one instance. Scores pass back and forth over
this graph: a pattern is as good for a kind as the instances it surrounds, and an
instance as likely as its good patterns say. Instances of no known form that good
patterns single out are personal data too.

Patterns count different instances, not occurrences, so that a passage copied many
times says no more than a single one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.llm.texts import split_by_key, text_id
from pedalstat.workspace import saved

KINDS = ("email", "ip", "card", "phone")
#: Instances that a pattern must beat before it can be trusted: its score is divided by their number and this.
DOUBT = 2.0
#: Least score of a pattern that may pass its score on, and of an instance that is taken for personal data.
LEAST_SCORE = 0.8
#: Scores have settled once none rises by more than this.
SETTLED = 1e-3

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]++")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# No match of these can start inside a run of digits that an earlier start has failed on, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
#: What follows a token in the same number, and what may stand between the two.
_GROUP = re.compile(r"[0-9]++(?:[().-]++[0-9]++)*+")
_JOINT = re.compile(r"\)? (?:- )?\(?")
#: Longest number in groups, an account number of 34 characters in fours; longer runs are tables of numbers.
_LONGEST = 42
_EDGE = "\"'`.,;:!?()[]{}<>*"
#: Characters beside a place that are read for words; a list of addresses without a space would else be read anew for each.
_CONTEXT = 80

SPAN = "struct<kind:string,start:int,end:int>"
INSTANCE = "struct<start:int,end:int,value:string,kind:string,patterns:array<string>>"


class Span(NamedTuple):
    """One find: code points ``start`` up to ``end``, exclusive."""

    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part is the run before the sign; read backwards it costs each character once.
        local = _LOCAL.match(text[max(done, text.rfind("@", done, at) + 1) : at][::-1])
        domain = _DOMAIN.match(text, at) if local else None
        if domain:
            yield at - local.end(), domain.end()
        done = domain.end() if domain else done
        at = text.find("@", max(done, at + 1))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c not in " -"]
    doubled = (d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_ip(found: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))


def _is_phone(found: str) -> bool:
    return 10 <= sum("0" <= c <= "9" for c in found) <= 15


_FORMS: tuple[tuple[str, re.Pattern, Callable[[str], bool]], ...] = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def plain_spans(text: str) -> list[Span]:
    """Personal data of a plain form, ordered by start, then kind."""
    spans = [Span("email", *s) for s in _emails(text)]
    for kind, form, holds in _FORMS:
        spans += [Span(kind, *m.span()) for m in form.finditer(text) if holds(m.group())]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Words beside a span: two before it, one before and one after it, one before it."""
    before = text[max(0, start - _CONTEXT) : start].lower().split()[-2:]
    after = text[end : end + _CONTEXT].lower().split()[:1]
    one = before[-1] if before else ""
    return [f"{' '.join(before)} _", f"{one} _ {''.join(after)}", f"{one} _ *"]


def _whole_numbers(text: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The tokens, with neighbouring digit groups as one."""
    at = 0
    while at < len(tokens):
        start, end = tokens[at]
        last = at + 1
        if "0" <= text[end - 1] <= "9" and "@" not in text[start:end]:
            while last < len(tokens) and _JOINT.fullmatch(text, end, tokens[last][0]) and _GROUP.fullmatch(text, *tokens[last]):
                end = tokens[last][1]
                last += 1
        if last == at + 1 or end - start > _LONGEST:
            yield from tokens[at:last]
        else:
            number = text[start:end]
            opened = number.count(")") > number.count("(") and text[start - 1 : start] == "("
            closed = number.count("(") > number.count(")") and text[end : end + 1] == ")"
            yield start - opened, end + closed
        at = last


def instances(text: str, spans: list[Span]) -> list[dict]:
    """The seeds and all other numbers and tokens with a digit or an at sign, with the patterns around them."""
    tokens: list[tuple[int, int]] = []
    found = [(s.start, s.end, s.kind) for s in spans]
    free = sorted((s.start, s.end) for s in spans)
    k = 0
    for token in _TOKEN.finditer(text):
        start, end = token.span()
        start += len(token.group()) - len(token.group().lstrip(_EDGE))
        end = start + len(text[start:end].rstrip(_EDGE))
        while k < len(free) and free[k][1] <= start:
            k += 1
        if end > start and not (k < len(free) and free[k][0] < end):
            tokens.append((start, end))
    found += [(start, end, None) for start, end in _whole_numbers(text, tokens)]
    return [{"start": a, "end": b, "value": text[a:b], "kind": kind, "patterns": _patterns(text, a, b)} for a, b, kind in found]


def _search(texts: pa.Array) -> pa.Array:
    """Plain spans and instances of each text of an Arrow batch."""
    rows = []
    for value in texts:
        text = value.as_py() or ""
        spans = plain_spans(text)
        rows.append({"spans": [s._asdict() for s in spans], "instances": instances(text, spans)})
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    instance = [("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("kind", pa.string()), ("patterns", pa.list_(pa.string()))]
    return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("instances", pa.list_(pa.struct(instance)))]))


def _at_least_score(score: Column) -> Column:
    return score >= LEAST_SCORE


def discovered(found: DataFrame) -> DataFrame:
    """``(value, kind)`` of the instances without a plain form that the patterns single out.

    ``found`` has a column ``instance`` with one instance a row. Scores only ever rise, and
    pass back and forth until they have settled and no further pattern is good. A value that two kinds
    claim goes to the likelier one, then to the first by name.
    """
    edges = found.select("instance.value", "instance.kind", F.explode("instance.patterns").alias("pattern")).distinct()
    edges = saved(edges, "patterns")
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("size"))
    seeds = edges.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    surrounds = edges.where("kind IS NULL").select("value", "pattern")
    scores, earlier, risen = seeds, None, 1.0
    while risen > SETTLED:
        sums = edges.select("value", "pattern").distinct().join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"))
        good = sums.join(sizes, "pattern").withColumn("trust", F.col("sum") / (F.col("size") + DOUBT)).where(_at_least_score(F.col("trust")))
        # Saved, so that a later round doesn't repeat the earlier ones.
        good = saved(good.select("pattern", "kind", "trust"), "trusted")
        likely = surrounds.join(good, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("score"))
        scores = seeds.unionByName(likely)
        rise = F.col("trust")
        compared = good
        if earlier is not None:
            compared = good.join(earlier.withColumnRenamed("trust", "before"), ["pattern", "kind"], "left")
            rise -= F.coalesce("before", F.lit(0.0))
        risen, earlier = compared.agg(F.max(rise)).first()[0] or 0.0, good
    best = likely.where(_at_least_score(F.col("score"))).groupBy("value").agg(F.min(F.struct(-F.col("score"), "kind")).alias("best"))
    return best.select("value", "best.kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_id, plain, learned)`` for each row of ``docs``: arrays of ``(kind, start, end)``.

    ``plain`` holds the finds by form and ``learned`` those by context, both ordered by
    start. A null text counts as empty. ``text_id`` is a hash of the text, so repeated
    rows and ids get the spans of their own text. Other columns are not read.
    """
    search = F.arrow_udf(_search, f"spans array<{SPAN}>, instances array<{INSTANCE}>")
    scanned = docs.select("doc_id", text_id("text").alias("text_id"), search("text").alias("found"))
    scanned = saved(scanned.select("doc_id", "text_id", "found.*"), "personal_data")
    single = scanned.select("text_id", F.explode("instances").alias("instance"))
    unseen = single.where("instance.kind IS NULL").select("text_id", "instance.value", "instance.start", "instance.end").distinct()
    spans = unseen.join(discovered(single), "value").groupBy("text_id")
    # Saved, so that Spark can split the rows of a very common text in the join below; it can't beside a grouping.
    learned = saved(spans.agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("learned")), "learned")
    ordered = F.transform("learned", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast(f"array<{SPAN}>")
    joined = scanned.join(learned, "text_id", "left")
    return joined.select("doc_id", "text_id", F.col("spans").alias("plain"), F.coalesce(ordered, none).alias("learned"))


def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for value, found in zip(texts, spans):
        text, parts, done = value.as_py(), [], 0
        for span in sorted(found.as_py() or [], key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= done:
                parts += [text[done : span["start"]], f"<{span['kind'].upper()}>"]
            done = max(done, span["end"])
        out.append("".join([*parts, text[done:]]) if parts else text)
    return pa.array(out, pa.string())


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each find in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Texts without a find stay as they are; a column ``n_chars`` is kept in step.
    """
    found = find_personal_data(docs).select("text_id", F.concat("plain", "learned").alias("spans"))
    found = saved(found.where(F.size("spans") > 0).groupBy("text_id").agg(F.any_value("spans").alias("spans")), "masks")
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_id("text").alias("text_id"))
    # Few texts have finds, so only these are shuffled.
    compared, clean = split_by_key(rows, found.select("text_id"))
    joined = compared.join(found, "text_id", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.col("masked"))
    mask = F.arrow_udf(_mask, "string")
    masked = joined.withColumn("masked", mask("row.text", "spans")).withColumn("text", text)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("text"))}
    masked = masked.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))
    return clean.select("row.*").union(masked)
