"""Personal data in texts, from fixed patterns and from weakly supervised labelling.

Four strict patterns find e-mail addresses, IP addresses, card numbers and
phone numbers.  Looser candidates (tokens that mix letters and digits, if they
are long or follow a cue word, and grouped numbers) are judged by labelers that vote for, against or not at
all: their form, a gazetteer of cue words before them, the punctuation around
them and a checksum.  Expectation-maximisation estimates from all votes how
reliable each labeler is, and a logistic regression trained on the resulting
probabilities makes the final decision.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table
from feedlens.session import ensure_checkpointing

_BYTE = "(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace(s.found, '[^0-9]', '')"

#: Kind, pattern and check of the strict kinds, in the order in which they are listed.
#: Possessive quantifiers and the look-behinds keep long runs of letters or
#: digits from being scanned once for every start, without changing any match.
STRICT = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", rf"s.found rlike r'^0*{_BYTE}(\.0*{_BYTE}){{3}}$'"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", f"length({_DIGITS}) between 14 and 19 and luhn_check({_DIGITS})"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) between 10 and 15"),
)

#: Candidates for the labelers: tokens of 16 or more characters with letters and digits, or 7 or more grouped digits.
LOOSE = (r"(?<![A-Za-z0-9_-])(?:(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
         r"|[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9_]))")

#: Words that announce an identifier, and words that announce some other number.
CUES = ("phone tel telephone telefon teléfono téléphone mobile mobil fax call token key secret password passwort "
        "contraseña card karte tarjeta carte account konto cuenta compte iban ssn passport login").split()
OTHER_CUES = "isbn issn doi version page seite página year jahr año total order build release pi".split()
#: A word of ``CUES`` and the token after it: letters and digits mixed, 4 or more after a colon or an equals sign, else 6 or more.
CUED = (rf"(?<![\p{{L}}\p{{N}}])(?i:{'|'.join(CUES)})(?:\x20?[:=]\x20?[\x22\x27]?(?=[A-Za-z0-9_-]{{4}})|\x20(?=[A-Za-z0-9_-]{{6}}))"
        r"(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]++")

#: Labelers: a vote of 1 for personal data, -1 against, 0 for none.  ``s.found`` is the span, ``s.left`` what precedes it.
VOTES = {
    "form": r"""case when s.found rlike r'^([0-9a-f]{32,}|(?=.*[0-9].*[0-9].*[0-9])[A-Z][A-Z0-9]{5,14}|[0-9]{3}[ .-][0-9]{2}[ .-][0-9]{4}|[0-9]{3}[ .)-]+[0-9]{3}[ .-][0-9]{4})$' then 1
                     when s.found rlike r'^([0-9]{1,3}(\.[0-9]{3})+|(19|20)[0-9]{2}[ .-][0-9]{1,2}[ .-][0-9]{1,2}.*|([0-9])\4*)$' then -1
                     else 0 end""",
    "gazetteer": rf"""case when lower(s.left) rlike r'(^|[^\p{{L}}])({'|'.join(CUES)})[^\p{{L}}]*$' then 1
                          when lower(s.left) rlike r'(^|[^\p{{L}}])({'|'.join(OTHER_CUES)})[^\p{{L}}]*$' then -1
                          else 0 end""",
    "context": r"""case when s.left rlike r'[=:] ?["\x27]?$' then 1 when s.left rlike r'[$€£#%/.,] ?$' then -1 else 0 end""",
    "checksum": f"""case when s.found rlike '[A-Za-z]' then 0
                         when length({_DIGITS}) between 14 and 19 then if(luhn_check({_DIGITS}), 1, -1) else 0 end""",
}
#: What the final classifier sees beside the votes.
SHAPE = {
    "length": "least(length(s.found), 48) / 8",
    "letters": "int(s.found rlike '[A-Za-z]')",
    "groups": r"least(size(split(s.found, '[^A-Za-z0-9]+')), 6)",
}


def _spans(text: str, pattern: str) -> Column:
    """All matches in ``text`` as ``start``, ``end`` (code points), ``found``, and the 24 characters to the ``left``.

    The text between the matches gives their positions.
    """
    pattern = "r'" + pattern + "'"
    return F.expr(f"""
        case when {text} rlike {pattern} then aggregate(
          arrays_zip(regexp_extract_all({text}, {pattern}, 0),
                     split({text}, {pattern}, -1)),
          named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int,found:string,left:string>>)),
          (acc, m) -> if(m.`0` is null, acc, named_struct(
            'at', acc.at + length(m.`1`) + length(m.`0`),
            'spans', concat(acc.spans, array(named_struct(
              'start', acc.at + length(m.`1`), 'end', acc.at + length(m.`1`) + length(m.`0`),
              'found', m.`0`, 'left', right(m.`1`, 24)))))),
          acc -> acc.spans)
        else cast(array() as array<struct<start:int,end:int,found:string,left:string>>) end""")


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct ``_pii``: valid spans of each strict kind, and ``loose`` candidates apart from them."""
    text = "coalesce(text, '')"
    kinds = [k for k, _, _ in STRICT]
    found = docs.select("*", F.struct(*(_spans(text, p).alias(k) for k, p, _ in STRICT),
                                      _spans(text, LOOSE).alias("loose"), _spans(text, CUED).alias("cued")).alias("_found"))
    token = "regexp_extract(s.found, '[A-Za-z0-9_-]+$', 0)"
    valid = found.select(*docs.columns, F.struct(
        *(F.expr(f"filter(_found.{k}, s -> {check})").alias(k) for k, _, check in STRICT), F.col("_found.loose"),
        # The cue word is not part of the span; it belongs to what precedes it.
        F.expr(f"""transform(_found.cued, s -> named_struct(
            'start', s.end - length({token}), 'end', s.end, 'found', {token},
            'left', right(concat(s.left, left(s.found, length(s.found) - length({token}))), 24)))""").alias("cued")).alias("_found"))
    apart = lambda spans, kinds: (f"filter(_found.{spans}, s -> " + " and ".join(
        f"not exists(_found.{k}, b -> b.start < s.end and s.start < b.end)" for k in kinds) + ")")
    return valid.select(*docs.columns, F.struct(
        *(F.col(f"_found.{k}") for k in kinds),
        F.expr(f"concat({apart('loose', kinds)}, {apart('cued', [*kinds, 'loose'])})").alias("loose")).alias("_pii"))


@dataclass(frozen=True)
class SpanClassifier:
    """A linear score over votes and shape; ``None`` where no candidate was there to learn from."""

    weights: dict[str, float] | None
    intercept: float = 0.0
    #: For each labeler, the estimated probability of its votes -1, 0, 1 given not personal, and given personal.
    reliability: dict[str, tuple[list[float], list[float]]] | None = None

    def accepts(self) -> str:
        """SQL over a candidate ``s``."""
        if self.weights is None:
            return "false"
        parts = [f"{w!r}D * ({(VOTES | SHAPE)[name]})" for name, w in self.weights.items()]
        return " + ".join([f"{self.intercept!r}D", *parts]) + " > 0"


def learn_span_classifier(docs: DataFrame, rounds: int = 15) -> SpanClassifier:
    """Estimate the labelers' reliability from all candidates of ``docs`` and train the classifier.

    Candidates are first counted by their votes and shape, so that both steps
    work on a short table of patterns.
    """
    ensure_checkpointing(docs.sparkSession)
    columns = list(VOTES | SHAPE)
    patterns = (_with_spans(docs.select("text")).select(F.explode("_pii.loose").alias("s"))
                .select(*(F.expr(sql).cast("double").alias(name) for name, sql in (VOTES | SHAPE).items()))
                .groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).coalesce(1).checkpoint())
    if patterns.isEmpty():
        return SpanClassifier(None)

    prior, chance = 0.5, {v: ([0.25, 0.6, 0.15], [0.1, 0.5, 0.4]) for v in VOTES}
    for _ in range(rounds):
        odds = F.lit(prior / (1 - prior))
        for v, (no, yes) in chance.items():
            odds = odds * F.get(F.array(*(F.lit(y / x) for x, y in zip(no, yes))), (F.col(v) + 1).cast("int"))
        personal = odds / (1 + odds)
        sums = patterns.agg(
            F.sum("n"), F.sum(personal * F.col("n")),
            *(F.sum(F.when(F.col(v) == vote, p * F.col("n")).otherwise(0.0))
              for v in VOTES for p in (1 - personal, personal) for vote in (-1, 0, 1))).first()
        # One imagined vote of each sort keeps every probability above zero.
        smooth = lambda part: [(x + 1) / (sum(part) + 3) for x in part]
        prior = (sums[1] + 1) / (sums[0] + 2)
        chance = {v: (smooth(sums[2 + 6 * i:5 + 6 * i]), smooth(sums[5 + 6 * i:8 + 6 * i]))
                  for i, v in enumerate(VOTES)}

    soft = patterns.select(*columns, F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), (personal * F.col("n")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), ((1 - personal) * F.col("n")).alias("weight")))))
    rows = VectorAssembler(inputCols=columns, outputCol="features").transform(soft)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(rows)
    return SpanClassifier(dict(zip(columns, map(float, model.coefficients))), float(model.intercept), chance)


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def _found_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with ``_pii``: sorted ``base`` and ``spans``, each of ``start``, ``place``, ``kind``, ``end``."""
    kinds = [k for k, _, _ in STRICT]
    of = lambda part, place, kind: (
        f"transform({part}, s -> named_struct('start', s.start, 'place', {place}, 'kind', {kind}, 'end', s.end))")
    base = ", ".join(of(f"_pii.{k}", i, f"'{k}'") for i, k in enumerate(kinds))
    more = of(f"filter(_pii.loose, s -> {classifier.accepts()})", len(kinds),
              "if(s.found rlike '[A-Za-z]', 'secret', 'number')")
    return (_with_spans(docs)
            .select(*docs.columns, F.struct(F.expr(f"array_sort(concat({base}))").alias("base"),
                                            F.expr(more).alias("more")).alias("_pii"))
            .select(*docs.columns, F.struct("_pii.base", F.expr("array_sort(concat(_pii.base, _pii.more))")
                                            .alias("spans")).alias("_pii")))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Counts and positions of personal data in every document's whole text.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (of the strict spans), ``spans`` (all, as
    kind:start:end) and ``n_learned``, the spans that the classifier added.
    A null text is empty.  Repeated rows come back repeated; other columns are
    ignored.
    """
    count = lambda kind: F.expr(f"cast(size(filter(_pii.base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return _found_spans(docs.select("doc_id", "text"), classifier).select(
        "doc_id", *(count(k) for k, _, _ in STRICT),
        F.sha2(F.expr(_listed("_pii.base")), 256).alias("base_sha256"), F.expr(_listed("_pii.spans")).alias("spans"),
        (F.size("_pii.spans") - F.size("_pii.base")).cast("long").alias("n_learned"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents, the labelers' reliability estimated on the same documents."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, learn_span_classifier(docs))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind in angle brackets, and ``n_chars`` brought up to date.

    A null text stays null, repeated rows stay repeated, and an empty table stays empty.
    """
    masked = F.expr("""
        aggregate(
          _pii.spans, named_struct('at', 0, 'parts', cast(array() as array<string>)),
          (acc, s) -> if(s.start < acc.at, named_struct('at', greatest(acc.at, s.end), 'parts', acc.parts), named_struct(
            'at', s.end, 'parts', concat(acc.parts, array(substring(text, acc.at + 1, s.start - acc.at), '<', upper(s.kind), '>')))),
          acc -> if(acc.at = 0, text, concat(array_join(acc.parts, ''), substring(text, acc.at + 1))))""")
    found = _found_spans(docs, learn_span_classifier(docs)).withColumn("text", masked)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)
