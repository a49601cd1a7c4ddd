"""Personal data in texts: fixed patterns, and wider candidates picked by boosted trees.

E-mail addresses, IP addresses, card numbers and phone numbers that follow
the strict patterns are always found.  Wider generators also propose spans
such as ``name (at) host (dot) org`` or a phone number without its plus sign.
Boosted trees score those with a possible format, by format and context.  They
learn from a sample of at most ``TRAINING_CANDIDATES`` candidates.  In it the
strictly valid ones count as personal data and the impossible ones as
something else.  Possible ones that are not strictly valid may be either, so
they are no examples, and the trees do not see the notation that sets them
apart, such as the plus sign.  The threshold is set on a third of the sampled
texts held back, so that ``PRECISION`` of what it accepts is right.

Finding spans is one pass over the texts without a shuffle.  Only the sample
of numbers that describe candidates reaches the driver, never a text.

Defined cases: null and empty texts hold nothing.  Without both kinds of
examples no candidates are added to the strict finds.  Repeated rows are read
row by row.  Further columns are ignored by ``find_personal_data`` and kept by
``redacted``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.boosting import BoostedTrees, fit
from burstwatch.llm.tables import read

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

AT, DOT = r"(?:@|[\x20]?[\[(]at[\])][\x20]?|[\x20]at[\x20])", r"(?:\.|[\x20]?[\[(]dot[\])][\x20]?|[\x20]dot[\x20])"
SPELLED_EMAIL = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{AT}[A-Za-z0-9-]{{1,63}}+(?:{DOT}[A-Za-z0-9-]{{1,63}}+){{1,5}}", re.IGNORECASE
)
NUMBER_GROUPS = re.compile(r"(?<![\w+])[(+]?[0-9](?:[\x20().-]{0,2}[0-9])++")
CUES = {
    "email": re.compile(r"mail|contact|write", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|server|host|address", re.IGNORECASE),
    "card": re.compile(r"card|visa|credit|account", re.IGNORECASE),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.IGNORECASE),
}
DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([.-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])")
CONTEXT = 32
TRAINING_CANDIDATES = 20_000
PRECISION = 0.98
EXAMPLE_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.bool_())

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each ``@`` outwards so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        if name and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield at - name, done
        else:
            done = at + 1
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by start and kind."""
    found = [(start, 0, end) for start, end in emails(text)]
    if re.search("[0-9]", text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = only_digits(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(only_digits(m[0])) <= 15]
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """Spans of the wide generators; one stretch of text may be proposed as several kinds."""
    found = []
    if "@" in text or re.search(r"\bat\b", text, re.IGNORECASE):
        found += [(m.start(), 0, m.end()) for m in SPELLED_EMAIL.finditer(text)]
    if re.search("[0-9]", text):
        for m in NUMBER_GROUPS.finditer(text):
            size = len(only_digits(m[0]))
            kinds = [1] * (m[0].count(".") == 3) + [2] * (12 <= size <= 19) + [3] * (9 <= size <= 15)
            found += [(m.start(), kind, m.end()) for kind in kinds]
    return sorted(found)


def has_cue(text: str, span: Span) -> bool:
    start, kind, _ = span
    return bool(CUES[KINDS[kind]].search(text[max(0, start - CONTEXT) : start]))


def is_octets(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(re.fullmatch("[0-9]{1,3}", p) and int(p) < 256 for p in parts)


def possible(text: str, span: Span) -> bool:
    """Whether a candidate is whole and has a format that its kind allows."""
    start, kind, end = span
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    inside = text[start:end]
    if kind == 0:
        top = re.split(DOT, inside, flags=re.IGNORECASE)[-1]
        return len(top) > 1 and top.isalpha()
    if kind == 1:
        return is_octets(inside)
    if kind == 2:
        return luhn(only_digits(inside))
    return not DATE.search(inside) and not is_octets(inside)


def everyday(text: str, span: Span) -> bool:
    """Whether prose and tables use the format of a candidate too, and no word like *mail* or *call* stands before it.

    Such are ``look at example.com``, bare runs of digits and rows of numbers.
    """
    start, kind, end = span
    if has_cue(text, span):
        return False
    inside = text[start:end].lower()
    groups = [len(g) for g in re.findall("[0-9]+", inside)]
    if kind == 0:
        return "." in inside.partition(" at ")[2]
    if kind == 2:
        return min(groups[:-1], default=4) < 4
    return kind == 3 and not (1 < len(groups) < 7 and groups[-1] >= 4 and len(set(groups)) > 1)


def describe(text: str, span: Span) -> list[float]:
    """Numbers on the format and surroundings of a candidate, the same for strict and wider notations."""
    start, kind, end = span
    inside = text[start:end]
    if kind == 3:  # country and area codes, like the plus sign, depend on the notation
        inside = re.search(r"(?:[0-9][^0-9]*){7}\Z", inside)[0]
    digits = only_digits(inside)
    plain = re.sub(AT, "@", re.sub(DOT, ".", inside, flags=re.IGNORECASE), flags=re.IGNORECASE)
    around = text[max(0, start - CONTEXT) : start]
    return [
        kind,
        (plain.rpartition(".")[2].isalpha(), is_octets(inside), luhn(digits), False)[kind],
        len(digits),
        len(plain),
        len(re.findall(r"[\x20().-]+", plain)),
        text[max(0, start - 1) : start].isalnum(),
        text[end : end + 1].isalnum(),
        has_cue(text, span),
        sum(c.isdigit() for c in around),
    ]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(0):
            text = value.as_py() or ""
            source = xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1
            strict = set(strict_spans(text))
            for span in candidates(text):
                if span in strict or not possible(text, span):
                    rows.append((source, *span[:2], [float(v) for v in describe(text, span)], span in strict))
        columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(EXAMPLE_TYPES)]
        yield pa.RecordBatch.from_arrays(columns, ["source", "start", "kind", "x", "y"])


def training_sample(docs: DataFrame, limit: int) -> DataFrame:
    """``limit`` examples by a hash of their text and place; copies of a text count once."""
    texts = docs.filter(F.col("text").rlike("[0-9@]")).select(F.col("text").cast("string"))
    place = ["source", "start", "kind"]
    examples = texts.mapInArrow(_examples, "source BIGINT, start BIGINT, kind BIGINT, x ARRAY<DOUBLE>, y BOOLEAN")
    return examples.dropDuplicates(place).orderBy(F.xxhash64(*place), *place).limit(limit)


def fit_selector(docs: DataFrame, limit: int = TRAINING_CANDIDATES) -> tuple[BoostedTrees, float] | None:
    """Trees and threshold from a sample of ``limit`` candidates, or None without both kinds of examples."""
    sample = training_sample(docs, limit).collect()
    if not sample:
        return None
    x, y = np.array([r.x for r in sample]), np.array([r.y for r in sample], float)
    held = np.array([r.source % 3 == 0 for r in sample])  # whole texts, so that none is on both sides
    if min(y[held].sum(), (1 - y[held]).sum(), y[~held].sum(), (1 - y[~held]).sum()) < 1:
        return None
    model = fit(x[~held], y[~held])
    scores = model.probability(x[held])
    for threshold in np.linspace(0.5, 0.99, 50):
        if (accepted := scores >= threshold).any() and y[held][accepted].mean() >= PRECISION:
            return model, float(threshold)
    return None


def all_spans(texts: list[str], selector: tuple[BoostedTrees, float] | None) -> list[tuple[list[Span], list[Span]]]:
    """Strict spans of each text, and these with the accepted candidates that overlap none of them."""
    strict = [strict_spans(text) for text in texts]
    merged = [list(spans) for spans in strict]
    if selector:
        model, threshold = selector
        wide = [
            (k, span)
            for k, text in enumerate(texts)
            for span in candidates(text)
            if all(span[2] <= start or end <= span[0] for start, _, end in strict[k])
            and possible(text, span)
            and not everyday(text, span)
        ]
        if wide:
            scores = model.probability(np.array([describe(texts[k], span) for k, span in wide], float))
            for (k, span), score in zip(wide, scores, strict=True):
                if score >= threshold:
                    merged[k].append(span)
    return list(zip(strict, [sorted(spans) for spans in merged], strict=True))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of every row of ``docs`` (``doc_id``, ``text``).

    The counts and ``base_sha256`` cover the strict spans, ``spans`` covers
    all.  Positions count code points and ends are exclusive.
    """
    selector = fit_selector(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = all_spans([t or "" for t in batch.column(1).to_pylist()], selector)
            counts = [pa.array([sum(k == kind for _, k, _ in base) for base, _ in found], pa.int64()) for kind in range(4)]
            digests = pa.array([hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([listed(every) for _, every in found], pa.string())
            names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, spans], names)

    schema = "doc_id BIGINT, n_email BIGINT, n_ip BIGINT, n_card BIGINT, n_phone BIGINT, base_sha256 STRING, spans STRING"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(find, schema)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; a null text stays null."""
    selector = fit_selector(docs)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            found = all_spans([t or "" for t in texts], selector)
            clean = [t if t is None else redact(t, spans) for t, (_, spans) in zip(texts, found, strict=True)]
            yield batch.set_column(at, "text", pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read(spark, root, "documents"))
