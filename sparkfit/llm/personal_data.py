"""Personal data in texts: patterns propose spans, checks confirm them, nearby words adjust the score.

E-mail addresses, IPv4 addresses, payment cards (Luhn) and international phone
numbers are always reported once their check passes. Account numbers (IBAN,
modulo 97), local phone numbers and access secrets are reported if their score
reaches ``REPORT_FROM``, which depends on the words before them. Spans count code
points, from ``start`` up to but not including ``end``, over the whole text.

Patterns never backtrack into what they have read, so time grows with the
length of the text even if it is one endless word.

Rules: a null text counts as empty and has no spans. Matches of one kind do not
overlap; those of different kinds may. Every row is returned, repeated ones too;
an empty table gives an empty result. A column named ``found`` is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.sources.tables import table_path

REPORT_FROM = 0.6
NEAR_WORDS = 0.25
CONTEXT_CHARS = 40
RUN_PARTS = 128
MARK, SPARE = "\x01", "\x02"
LOCAL_PART = "[A-Za-z0-9._%+-]"
#: Length of account numbers by country code.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN_CODES = "|".join(IBAN_COUNTRIES.values())
IBAN = "|".join(
    rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items()
)
# Other countries' numbers reach as far as they can, but not into a number of a listed one.
OTHER_IBAN = rf"(?!{IBAN_CODES})[A-Z]{{2}}[0-9]{{2}}(?:(?!\x20(?:{IBAN_CODES})[0-9]{{2}})\x20?[A-Z0-9]){{11,30}}+"
AT_MOST_255 = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, its score without context, and words that make it likelier.

    ``sign`` is a character of every match: texts without it need no search.
    """

    name: str
    pattern: str
    score: float
    words: str
    always: bool = False
    sign: str = ""


KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9, "mail|contact|write|address", always=True, sign="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address|login", always=True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|debit|payment", always=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|call|tel|mobile|fax", always=True, sign="+"),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN}|{OTHER_IBAN})\b", 0.8, "iban|account|bank"),
    Kind(
        "local_phone",
        r"(?<![0-9)])\([0-9]{3}\)\x20?[0-9]{3}[\x20-][0-9]{4}(?![0-9])",
        0.6, "phone|call|tel|mobile|fax", sign="(",
    ),
    Kind("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+", 0.4, "token|secret|key|password|passwd"),
)


def proposed(text: Column, kind: Kind) -> Column:
    """Non-overlapping matches from the left that pass their check, as ``(start, end, value, before)``.

    Matches are put between marks and the text is cut there: every second part is
    a match, and the lengths of the parts before it give its place. ``before`` is
    the text right before the match, after the last text outside of matches, so
    that a word in front of a list counts for every item.

    Adding a span copies those found before, so a match is checked first and the
    parts are read in runs of ``RUN_PARTS``: the first pass finds what every run
    needs to know of the text before it, the second one its spans.
    """
    unmarked = F.when(F.contains(text, F.lit(MARK)), F.translate(text, MARK, SPARE)).otherwise(text)
    marked = F.regexp_replace(unmarked, F.lit(kind.pattern), F.lit(f"{MARK}$0{MARK}"))
    no_spans = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")
    beginning = F.expr("named_struct('at', 0, 'odd', false, 'last', '', 'outside', '')")

    def latest(before: Column, part: Column) -> Column:
        return F.right(F.concat(before, F.right(part, F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))

    def passed(seen: Column, part: Column) -> Column:
        return F.struct(
            (seen["at"] + F.length(part)).cast("int").alias("at"),
            (~seen["odd"]).alias("odd"),
            latest(seen["last"], part).alias("last"),
            F.when(seen["odd"], seen["outside"]).otherwise(latest(seen["outside"], part)).alias("outside"),
        )

    def collected(found: Column, part: Column) -> Column:
        seen = found["seen"]
        span = F.struct(
            seen["at"].alias("start"),
            (seen["at"] + F.length(part)).cast("int").alias("end"),
            part.alias("value"),
            F.concat_ws("\n", seen["outside"], seen["last"]).alias("before"),
        )
        spans = F.when(seen["odd"] & confirmed(kind, part), F.concat(found["spans"], F.array(span)))
        return F.struct(passed(seen, part).alias("seen"), spans.otherwise(found["spans"]).alias("spans"))

    def before_runs(runs: Column) -> Column:
        def add(states: Column, run: Column) -> Column:
            return F.concat(states, F.array(F.aggregate(run, F.element_at(states, -1), passed)))

        return F.aggregate(F.slice(runs, 1, F.size(runs) - 1), F.array(beginning), add)

    def spans_of_run(run: Column, seen: Column) -> Column:
        start = F.struct(seen.alias("seen"), no_spans.alias("spans"))
        return F.aggregate(run, start, collected, lambda found: found["spans"])

    def in_runs(parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / RUN_PARTS).cast("int"))
        return F.transform(numbers, lambda i: F.slice(parts, i * RUN_PARTS + 1, F.lit(RUN_PARTS)))

    # An array of one element names a value, so that it is computed once.
    runs = F.transform(F.array(F.split(marked, MARK)), in_runs)
    spans = F.transform(runs, lambda r: F.flatten(F.zip_with(r, before_runs(r), spans_of_run)))[0]
    return F.when(F.contains(text, F.lit(kind.sign)), spans).otherwise(no_spans)


def modulo_97(account: Column) -> Column:
    """The remainder that is 1 for a valid account number: first four characters last, letters as 10 to 35."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97).cast("int")

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, sign: F.when(sign == "", rest).otherwise(step(rest, sign)))


def confirmed(kind: Kind, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind.name == "ip":
        return value.rlike(rf"^{AT_MOST_255}(?:\.{AT_MOST_255}){{3}}$")
    if kind.name == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind.name == "phone":
        return F.length(digits).between(10, 15)
    if kind.name == "iban":
        return modulo_97(value) == 1
    if kind.name == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``found``: spans as ``(start, rank, end, kind, value, score)`` in text order.

    ``rank`` is the kind's place in ``KINDS`` and orders spans that start together.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def spans(rank: int, kind: Kind) -> Column:
        def scored(span: Column) -> Column:
            near = F.lower(span["before"]).rlike(rf"\b(?:{kind.words})")
            score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, NEAR_WORDS).otherwise(0.0))
            return F.struct(
                span["start"].alias("start"),
                F.lit(rank).alias("rank"),
                span["end"].alias("end"),
                F.lit(kind.name).alias("kind"),
                span["value"].alias("value"),
                score.alias("score"),
            )

        found = F.transform(proposed(text, kind), scored)
        return found if kind.always else F.filter(found, lambda span: span["score"] >= REPORT_FROM)

    every = F.concat(*[spans(rank, kind) for rank, kind in enumerate(KINDS)])
    return docs.withColumn("found", F.array_sort(every))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts of the always reported kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "found")
    always = [kind.name for kind in KINDS if kind.always]

    def count(name: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return found.select(
        "doc_id",
        *[count(name) for name in always],
        F.sha2(listed(F.filter("found", lambda s: s["rank"] < len(always))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
