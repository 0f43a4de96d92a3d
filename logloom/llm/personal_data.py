"""Personal data in texts: fixed patterns, extended by a skip-chain random field.

Patterns find e-mail and IP addresses, payment cards and international phone
numbers.  The other number groups and ``@`` words of a document are then
labelled together with the pattern spans by a conditional random field.  It
links neighbouring mentions and, over any distance, mentions of the same
digits or address, so a phone number that is repeated in another notation gets
the label of its first mention.  Loopy message passing finds the labels.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Label numbers are positions in KINDS; this one means no personal data.
NONE = len(KINDS)

#: Label probabilities of a shape that training has not met.
UNSEEN = np.array([0.125] * len(KINDS) + [0.5])

Span = tuple[int, int, int]  # kind, start, end

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a digit run; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_MENTION = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}|[^\s@]{1,64}@[^\s@]{1,255}")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches of local part, ``@`` and dotted domain, in linear time."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        floor = at + 1
        if domain:
            floor = domain.end()
            yield 0, start, floor
        at = text.find("@", floor)


def pattern_spans(text: str) -> list[Span]:
    """Spans of all four patterns, by start and then kind; matches that fail a check are dropped."""
    spans = list(emails(text))
    if _ANY_DIGIT.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") for part in match.group().split(".")]
            if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
                spans.append((1, *match.span()))
        for match in _CARD.finditer(text):
            digits = match.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *match.span()))
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", match.group())) <= 15:
                spans.append((3, *match.span()))
    return sorted(spans, key=lambda span: (span[1], span[0]))


def other_mentions(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Number groups of six or more digits and ``@`` words outside all spans."""
    found, position = [], 0
    for _, start, end in [*spans, (NONE, len(text), len(text))]:
        if start > position:
            found += [m.span() for m in _MENTION.finditer(text, position, start)]
        position = max(position, end)
    return found


def mention_shape(mention: str) -> tuple[str, str]:
    """What a mention looks like, and a coarser description to fall back on."""
    if "@" in mention:
        return "@" + str(mention.count(".") > 0), "@"
    digits = _NOT_DIGITS.sub("", mention)
    signs = "".join(sorted(set(_ANY_DIGIT.sub("", mention))))
    valid = 12 <= len(digits) <= 19 and passes_luhn(digits)
    return f"{len(digits)}{signs}{valid}", f"{len(digits)}"


def same_entity_key(mention: str) -> str:
    """Equal for mentions of one address or number, whatever its notation or country code."""
    return mention.lower().strip(".,;:") if "@" in mention else _NOT_DIGITS.sub("", mention)[-9:]


def links(mentions: list[str]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours, and the next mention of the same entity, as pairs of numbers."""
    last: dict[str, int] = {}
    skips = []
    for i, mention in enumerate(mentions):
        key = same_entity_key(mention)
        if last.get(key, i - 1) < i - 1:
            skips.append((last[key], i))
        elif key in last:
            skips.append((i - 1, i))
        last[key] = i
    linked = set(skips)
    return [(i, i + 1) for i in range(len(mentions) - 1) if (i, i + 1) not in linked], skips


@dataclass(frozen=True)
class MentionField:
    """Potentials of the random field: by shape, for neighbours and for skip links."""

    shapes: dict[str, np.ndarray]
    neighbours: np.ndarray
    skips: np.ndarray

    def unary(self, mention: str) -> np.ndarray:
        shape, coarse = mention_shape(mention)
        return self.shapes.get(shape, self.shapes.get(coarse, UNSEEN))


def train(docs: DataFrame, sample_rows: int = 20_000) -> MentionField:
    """Fit each group of potentials on its own counts, with pattern spans as labels.

    Counts come from the ``sample_rows`` documents of smallest text hash, and
    from further copies of the last one.
    They grow with the number of shapes, not of documents.  Without any mention
    the potentials say "none" and nothing is added to the patterns.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"].to_pylist():
                nodes = labelled_mentions(text or "")
                labels = [label for label, _, _ in nodes]
                mentions = [text[a:b] for _, a, b in nodes]
                near, far = links(mentions)
                # What repeats a pattern's find in another notation has no known label.
                unknown = {i for pair in far for i in pair if labels[i] == NONE
                           and any(labels[j] < NONE for j in pair)}
                for i, mention in enumerate(mentions):
                    if i not in unknown:
                        for shape in mention_shape(mention):
                            counts["shape", shape, labels[i], 0] += 1
                for kind, pairs in (("neighbour", near), ("skip", far)):
                    counts.update((kind, "", labels[a], labels[b]) for a, b in pairs
                                  if unknown.isdisjoint((a, b)))
            rows = [(*key, n) for key, n in counts.items()]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("part", "shape", "a", "b", "n"), row)) for row in rows], COUNTS)

    # Only hashes are sorted; the chosen texts are read where they lie.
    text_hash = F.xxhash64("text")
    smallest = docs.select(text_hash.alias("h")).orderBy("h").limit(sample_rows)
    last = smallest.agg(F.max("h")).first()[0]
    sample = docs.select("text").where(text_hash <= F.lit(last).cast("long"))
    rows = (sample.mapInArrow(count, "part string, shape string, a long, b long, n long")
            .groupBy("part", "shape", "a", "b").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "part", "shape", "a", "b").limit(20_000).collect())
    shapes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(NONE + 1))
    pairs = {"neighbour": np.zeros((NONE + 1, NONE + 1)), "skip": np.zeros((NONE + 1, NONE + 1))}
    for row in rows:
        if row.part == "shape":
            shapes[row.shape][row.a] += row.n
        else:
            pairs[row.part][row.a, row.b] += row.n
    prior = sum(shapes.values(), UNSEEN)
    prior = prior / prior.sum()
    independent = np.outer(prior, prior)

    def compatibility(counts: np.ndarray, expected: np.ndarray, weight: float) -> np.ndarray:
        """How much likelier than by chance two labels meet, smoothed by ``expected``."""
        counts = counts + counts.T + weight * expected
        return counts / counts.sum() / independent

    # Nine equal digits hardly meet by chance: such mentions differ once in 10,000.
    agree = 0.9999 * np.diag(prior) + 0.0001 * independent
    return MentionField({shape: (n + UNSEEN) / (n.sum() + 1) for shape, n in shapes.items()},
                        compatibility(pairs["neighbour"], independent,
                                      10 + 2 * pairs["neighbour"].sum()),
                        compatibility(pairs["skip"], agree, 10))


COUNTS = pa.schema([("part", pa.string()), ("shape", pa.string()), ("a", pa.int64()),
                    ("b", pa.int64()), ("n", pa.int64())])


def labelled_mentions(text: str) -> list[Span]:
    """Pattern spans and the other mentions, the latter as ``NONE``, in text order."""
    spans = pattern_spans(text)
    others = [(NONE, *span) for span in other_mentions(text, spans)]
    return sorted(spans + others, key=lambda span: (span[1], span[0]))


def label_probabilities(field: MentionField, mentions: list[str], fixed: list[int],
                        rounds: int = 30) -> np.ndarray:
    """Marginal label probabilities by loopy message passing.

    Mentions found by a pattern are observed: their label in ``fixed`` is below
    NONE and certain.
    """
    unary = np.array([np.eye(NONE + 1)[label] + 1e-9 if label < NONE else field.unary(mention)
                      for mention, label in zip(mentions, fixed)])
    near, far = links(mentions)
    if not near and not far:
        return unary / unary.sum(axis=1, keepdims=True)
    ends = np.array(near + far)
    potential = np.concatenate([np.repeat(field.neighbours[None], len(near), 0),
                                np.repeat(field.skips[None], len(far), 0)])
    source, target = np.concatenate([ends, ends[:, ::-1]]).T
    potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
    reverse = np.roll(np.arange(len(source)), len(ends))
    messages = np.zeros((len(source), NONE + 1))  # logarithms
    for _ in range(rounds):
        belief = np.log(unary)
        np.add.at(belief, target, messages)
        outgoing = belief[source] - messages[reverse]
        outgoing = np.exp(outgoing - outgoing.max(axis=1, keepdims=True))
        new = np.log(np.einsum("ea,eab->eb", outgoing, potential))
        new -= new.max(axis=1, keepdims=True)
        moved = np.abs(new - messages).max()
        messages = (new + messages) / 2 if moved > 1e-3 else new
        if moved <= 1e-3:
            break
    belief = np.log(unary)
    np.add.at(belief, target, messages)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def find_spans(text: str, field: MentionField, least_probability: float = 0.9) -> list[tuple]:
    """``(kind, start, end, by_pattern)`` of all personal data, by start and then kind."""
    nodes = labelled_mentions(text)
    labels = [label for label, _, _ in nodes]
    found = [(label, start, end, True) for label, start, end in nodes if label < NONE]
    if found and len(found) < len(nodes):  # without both there is nothing to carry over
        probabilities = label_probabilities(field, [text[a:b] for _, a, b in nodes], labels)
        for (label, start, end), p in zip(nodes, probabilities):
            if label == NONE and p[:NONE].max() >= least_probability:
                found.append((int(p[:NONE].argmax()), start, end, False))
    return sorted(found, key=lambda span: (span[1], span[0]))


SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def personal_data(spark: SparkSession, field: MentionField):
    """A column function giving the spans of a text in code points, ends exclusive.

    Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("by_pattern", pa.bool_())]))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p}
                          for k, a, b, p in find_spans(text or "", shared.value)]
                         for text in texts.to_pylist()], kind)

    return spans


def without_spans(text: str | None, spans: Iterable[tuple[str, int, int]]) -> str | None:
    """``text`` with each span (kind, start, end) replaced by its kind in brackets."""
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind}]"]
        position = max(position, end)
    return "".join(parts) + text[position:] if parts else text


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, such as ``[phone]``.

    Of overlapping spans the first is named and all are removed.  Null stays null.
    """

    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([without_spans(text, [(s["kind"], s["start"], s["end"]) for s in spans or ()])
                         for text, spans in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    return replace(text, spans)


def redaction(spark: SparkSession, field: MentionField):
    """A column function that finds a text's personal data and gives the text ``redacted``.

    Doing both at once takes one Python worker per task instead of two.
    """
    shared = spark.sparkContext.broadcast(field)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([without_spans(text, [(KINDS[k], a, b) for k, a, b, _ in
                                              find_spans(text or "", shared.value)])
                         for text in texts.to_pylist()], pa.string())

    return redact


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    spans = personal_data(spark, train(docs))
    found = docs.select("doc_id", spans("text").alias("spans")).withColumn(
        "base", F.expr("filter(spans, s -> s.by_pattern)"))
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    return found.select(
        "doc_id",
        *[F.expr(f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS LONG)").alias(f"n_{kind}")
          for kind in KINDS],
        F.sha2(F.expr(listed.format("base")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))
