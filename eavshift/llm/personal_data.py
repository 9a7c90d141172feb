"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is built from Spark's own functions. Positions come from cutting the
text at the matches: the lengths of the pieces between them add up to offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEARBY = 40  # characters on either side in which context words count
MASKED = 0.5  # the least score that is masked: what has no checksum falls below it if words nearby speak against it


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``valid`` is a condition on the matched text ``hit`` and its digits
    ``digits``. ``score`` is the confidence of a valid match; a word of
    ``likelier`` nearby adds 0.2, one of ``unlikelier`` takes 0.2 away.
    """

    name: str
    pattern: str
    needs: str
    valid: str
    score: float
    likelier: str
    unlikelier: str


# The length of an international bank account number, by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24,
    "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26,
    "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}


def _iban_pattern() -> str:
    """Each country's code with exactly as many characters as its numbers have, so that a word after them does not count."""
    countries: dict[int, list[str]] = {}
    for country, length in IBAN_LENGTHS.items():
        countries.setdefault(length, []).append(country)
    forms = "|".join(rf"(?:{'|'.join(c)})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in sorted(countries.items()))
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{forms})(?![A-Za-z0-9])"


_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Patterns that begin with a run start only where the run does, or where the last match ended,
# and never give characters back: long runs without a match are read once.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         "true", 0.9, "mail|contact|write", "example"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".",
         rf"hit rlike '^{_PART}([.]{_PART}){{3}}$'", 0.6, "address|host|server|login", "version|release|section"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "",
         "length(digits) between 16 and 19 and luhn_check(digits)", 0.8, "card|visa|payment|credit", "order|invoice"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         "length(digits) between 8 and 15", 0.6, "phone|tel|call|mobile|fax", "score|version"),
    # the remainder of the digits, letters standing for 10 to 35, with the first four characters moved to the end
    Kind("iban", _iban_pattern(), "",
         "aggregate(split(concat(substring(replace(hit, ' ', ''), 5), left(hit, 4)), ''), 0L, (r, c) -> "
         "case when c = '' then r when c between '0' and '9' then (r * 10 + ascii(c) - 48) % 97 "
         "else (r * 100 + ascii(c) - 55) % 97 end) = 1", 0.9, "iban|account|bank|transfer", "order|invoice"),
)
BASE_KINDS = ("email", "ip", "card", "phone")

_SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _spans(kind: Kind, hits: str, pieces: str) -> Column:
    """The valid ones of ``hits``, located by the ``pieces`` of text around them."""
    located = F.expr(f"""
        aggregate(
            zip_with({hits}, sequence(0, size({hits}) - 1), (hit, i) -> struct(hit, i)),
            cast(struct(0, array()) as struct<at:int,found:array<struct<hit:string,start:int,nearby:string>>>),
            (done, x) -> struct(
                done.at + length({pieces}[x.i]) + length(x.hit) as at,
                concat(done.found, array(struct(
                    x.hit as hit, done.at + length({pieces}[x.i]) as start,
                    lower(concat(right({pieces}[x.i], {NEARBY}), ' ', left({pieces}[x.i + 1], {NEARBY}))) as nearby
                ))) as found),
            done -> done.found)""")
    known = F.transform(located, lambda x: F.struct(
        x.hit.alias("hit"), F.regexp_replace(x.hit, "[^0-9]", "").alias("digits"),
        x.start.alias("start"), x.nearby.alias("nearby")))
    condition = kind.valid.replace("digits", "x.digits").replace("hit", "x.hit")
    return F.when(F.size(hits) > 0, known), condition


def _free_prefix(names: list[str]) -> str:
    """A beginning for names of helper columns that no column in ``names`` can have."""
    return "_" * (1 + max(map(len, names)))


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add ``out``: an array of (kind, start, end, score), by kind as listed in KINDS, then by start.

    Offsets count code points from 0; ``end`` is exclusive. Matches of one
    kind do not overlap, those of different kinds may. A null or empty text
    has no spans. All other columns and all rows are kept; ``out`` replaces a
    column of that name.
    """
    names = docs.columns
    own = _free_prefix([*names, out])
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({
        f"{own}hits_{k.name}": F.when(
            F.contains(content, F.lit(k.needs)), F.regexp_extract_all(content, F.lit(k.pattern), F.lit(0)))
        for k in KINDS})
    found = found.withColumns({
        f"{own}pieces_{k.name}": F.when(F.size(f"{own}hits_{k.name}") > 0, F.split(content, k.pattern, -1)) for k in KINDS})
    conditions = {}
    columns = {}
    for k in KINDS:
        columns[f"{own}known_{k.name}"], conditions[k.name] = _spans(k, f"{own}hits_{k.name}", f"{own}pieces_{k.name}")
    found = found.withColumns(columns)
    each = [
        f"""coalesce(transform(filter({own}known_{k.name}, x -> {conditions[k.name]}), x -> struct(
            '{k.name}' as kind, x.start as start, cast(x.start + length(x.hit) as int) as end,
            cast({k.score} + if(x.nearby rlike '{k.likelier}', 0.2, 0) - if(x.nearby rlike '{k.unlikelier}', 0.2, 0)
                as double) as score)), cast(array() as array<{_SPAN}>))"""
        for k in KINDS]
    found = found.withColumn(out, F.expr(f"concat({', '.join(each)})"))
    return found.select(*[c for c in names if c != out], out)


def mask_personal_data(docs: DataFrame, text: str = "text", least: float = MASKED) -> DataFrame:
    """``docs`` with each span of at least this score replaced by its kind, such as ``<email>``.

    Overlapping spans are covered together, under the name of the first.
    Null texts stay null; rows and columns are kept.
    """
    spans = _free_prefix(docs.columns)
    found = find_personal_data(docs, text, spans).withColumn(spans, F.array_sort(F.expr(
        f"transform(filter({spans}, s -> s.score >= {least}), s -> struct(s.start as start, s.end as end, s.kind as kind))")))
    masked = F.expr(f"""
        aggregate({spans}, cast(struct(0, array()) as struct<at:int,parts:array<string>>),
            (done, s) -> struct(
                greatest(done.at, s.end) as at,
                if(s.start >= done.at,
                   concat(done.parts, array(substring(`{text}`, done.at + 1, s.start - done.at), concat('<', s.kind, '>'))),
                   done.parts) as parts),
            done -> concat(array_join(done.parts, ''), substring(`{text}`, done.at + 1)))""")
    return found.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(F.col(text))).select(*docs.columns)
