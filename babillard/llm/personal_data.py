"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks find what is certain.  Looser patterns propose
further, overlapping spans, and gradient-boosted trees judge them by their
format and by what stands around them.  The trees learn from certain finds,
rewritten as people write them loosely, and from proposals that a check refutes;
a proposal is taken above a threshold that is calibrated on proposals not used
for learning.  All of it is column
expressions: texts are read once and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: A match begins where the last one ended or where its run of characters
#: begins, which keeps the search linear in the length of the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without a match of this has no match of the pattern.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Proposals of each kind: the same things written in other ways.
LOOSE = {
    "email": r"(?<![^\s<(\[])[^\s@<>()\[\]]++(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@<>()\[\]]++",
    "number": r"(?:\G|(?<![0-9]))[0-9](?:[\x20()./:-]{0,2}[0-9]){6,}+",
}
CONTEXT = 24
#: Long texts are searched in blocks of at least so many characters.  A block
#: ends at white space that no match can hold: any but a plain space, or a space
#: between a letter and something other than an opening bracket.
BLOCK = 2000
BLOCKS = rf"(?s).{{1,{BLOCK}}}.*?(?:(?=[\t-\r])|(?<=[A-Za-z])(?=\x20[^(\x5B])|\z)"
HINTS = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|credit|pay", "phone": "tel|phone|call|fax|mobile"}

SPAN = "struct<kind:int,start:int,end:int>"


def _digits(hit: str) -> str:
    return f"regexp_replace({hit}, '[^0-9]', '')"


def confirmed(kind: str, hit: str) -> str:
    """SQL: whether a match of the strict pattern passes the check of its kind."""
    return {
        "email": "true",
        "ip": f"forall(split({hit}, '[.]'), p -> length(ltrim('0', p)) <= 3 and coalesce(try_cast(right(p, 3) as int), 0) <= 255)",
        "card": f"length({_digits(hit)}) between 14 and 19 and luhn_check({_digits(hit)})",
        "phone": f"length({_digits(hit)}) between 10 and 15",
    }[kind]


def _rewritten(kind: str, hit: str) -> str:
    """SQL: a match of the strict pattern in a notation that only the loose one
    finds, one of several by its hash."""
    one_of = lambda *ways: f"element_at(array({', '.join(map(repr, ways))}), cast(pmod(xxhash64({hit}), {len(ways)}) as int) + 1)"
    return {
        "email": f"regexp_replace({hit}, '@', {one_of('(at)', ' (at) ', '[at]', ' [at] ')})",
        "card": f"regexp_replace({_digits(hit)}, '([0-9]{{4}})(?=[0-9])', concat('$1', {one_of('.', '/', '  ')}))",
        "phone": f"regexp_replace(substring({hit}, 2), '[^0-9]+', {one_of(' ', '-', '.', '/')})",
    }[kind]


def _refuted(kind: str, hit: str, before: str, after: str) -> str:
    """SQL: whether a proposal cannot be of its kind, however it is written."""
    return {
        "email": f"not rlike(regexp_replace({hit}, r' ?[(]at[)] ?| ?\\x5Bat\\x5D ?', '@'), r'{PATTERNS['email']}')",
        "card": f"not ({confirmed('card', hit)})",
        # Dates, times, parts of longer names, and bare digits that nothing calls a phone number.
        "phone": f"""not ({confirmed('phone', hit)}) or rlike({hit}, '^(19|20)[0-9]{{2}}[-./ ]?[01][0-9][-./ ]?[0-3][0-9]|:')
            or rlike({before}, '[A-Za-z0-9_#=.,-]$') or rlike({after}, '^[A-Za-z0-9_=%]')
            or (rlike({hit}, '^[0-9]+$') and not rlike(lower({before}), '{HINTS['phone']}'))""",
    }[kind]


def _spans(text: str, pattern: str, needs: str, kind: int, check: str) -> str:
    """SQL: the checked matches of ``pattern`` as spans of code points.  The
    pieces between the matches give the positions."""
    return f"""
    if(rlike({text}, r'{needs}'), aggregate(
        zip_with(split({text}, r'{pattern}', -1), regexp_extract_all({text}, r'{pattern}', 0),
            (piece, hit) -> named_struct('piece', piece, 'hit', hit)),
        named_struct('at', 0, 'found', cast(array() as array<{SPAN}>)),
        (a, x) -> named_struct(
            'at', a.at + length(x.piece) + coalesce(length(x.hit), 0),
            'found', if(x.hit is not null and {check}, array_append(a.found, named_struct(
                'kind', {kind}, 'start', a.at + length(x.piece), 'end', a.at + length(x.piece) + length(x.hit))), a.found)),
        a -> a.found), cast(array() as array<{SPAN}>))"""


def _certain(text: str) -> str:
    """SQL: all spans that the strict patterns find in ``text``."""
    return f"concat({', '.join(_spans(text, PATTERNS[k], NEEDS[k], i, confirmed(k, 'x.hit')) for i, k in enumerate(KINDS))})"


def _open(text: str, spans: str) -> str:
    """SQL: the proposals in ``text`` that overlap none of ``spans``."""
    return f"filter({_proposals(text)}, p -> not exists({spans}, s -> s.start < p.end and s.end > p.start))"


def _features(kind: int, hit: str, before: str, after: str) -> list[str]:
    """SQL: what the trees see of a proposal."""
    count = lambda pattern: f"regexp_count({hit}, '{pattern}')"
    return [
        str(kind), f"length({hit})", count("[0-9]"), count("[.]"), count("[ -]"), count("[()/:]"), count("[0-9]+"),
        count("[@]"), f"cast(luhn_check({_digits(hit)}) as int)",
        f"cast(rlike({before}, '[A-Za-z0-9+]$') as int)", f"cast(rlike({after}, '^[A-Za-z0-9]') as int)",
        f"cast(rlike({before}, r'[(] ?$|[+][0-9]{{1,3}}[ (]*$') as int)",
        f"cast(rlike(lower({before}), '{'|'.join(HINTS.values())}') as int)",
    ]


N_FEATURES = 13


def _proposals(text: str) -> str:
    """SQL: overlapping proposals in ``text``, each for every kind that it may be."""
    email = _spans(text, LOOSE["email"], r"@|[(\[]at[)\]]", 0, "true")
    number = _spans(text, LOOSE["number"], r"[0-9][^A-Za-z]{0,16}[0-9]", 1, "true")
    return f"""concat({email}, flatten(transform({number}, s -> array(
        s, named_struct('kind', 2, 'start', s.start, 'end', s.end), named_struct('kind', 3, 'start', s.start, 'end', s.end)))))"""


def _let(name: str, value: str, result: str) -> str:
    """SQL: ``result``, in which ``name`` stands for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _blocks(text: str) -> str:
    """SQL: a text in blocks: ``at``, where each begins, its ``text``, and that
    with some of what stands ``around`` it, from character ``lead`` on."""
    near = 2 * CONTEXT
    pieces = f"if(octet_length({text}) <= {BLOCK}, array({text}), regexp_extract_all({text}, r'{BLOCKS}', 0))"
    begins = """aggregate(pieces, named_struct('at', 0, 'all', cast(array() as array<int>)),
        (a, x) -> named_struct('at', a.at + length(x), 'all', array_append(a.all, a.at)), a -> a.all)"""
    before, after = f"coalesce(right(get(pieces, i - 1), {near}), '')", f"coalesce(left(get(pieces, i + 1), {near}), '')"
    block = f"named_struct('at', begins[i], 'text', x, 'around', concat({before}, x, {after}), 'lead', length({before}))"
    return _let("pieces", pieces, _let("begins", begins, f"transform(pieces, (x, i) -> {block})"))


def _described(block: str, span: str) -> list[str]:
    """SQL: a span of a block, and the characters before and after it."""
    first, last = f"({block}.lead + {span}.start)", f"({block}.lead + {span}.end)"
    hit = f"substring({block}.around, {first} + 1, {span}.end - {span}.start)"
    before = f"substring({block}.around, greatest(1, {first} + 1 - {CONTEXT}), least({CONTEXT}, {first}))"
    return [hit, before, f"substring({block}.around, {last} + 1, {CONTEXT})"]


@dataclass
class SpanModel:
    """SQL of the trees' score of a proposal, over ``f[0]``, ``f[1]`` and so on,
    and the score from which a proposal is taken; no trees: none is taken."""

    score: str = ""
    threshold: float = 0.0


def _tree(node) -> str:
    if node.subtreeDepth() == 0:
        return f"{node.prediction():.6f}D"
    split = node.split()
    return f"if(f[{split.featureIndex()}] <= {split.threshold():.6f}D, {_tree(node.leftChild())}, {_tree(node.rightChild())})"


def fit(docs: DataFrame, trees: int = 8, precision: float = 0.99) -> SpanModel:
    """Learn from all proposals apart from all certain spans, as only they can be
    added: right ones are certain finds rewritten in their own
    surroundings, wrong ones are refuted by a check, and the others, which nobody
    can tell, are left out.  Proposals that look the same to the trees are one row
    with their number as its weight.  One proposal in four, by a hash of its
    surroundings, is set aside to find
    the lowest score at which ``precision`` of them are right; if there is
    none, or one sort of proposals only, the strict spans stay alone."""
    columns = lambda parts: [F.expr(e).alias(n) for n, e in zip(("hit", "before", "after"), parts, strict=True)]
    by_kind = lambda sql: "case kind " + " ".join(f"when {i} then {sql(k)}" for i, k in enumerate(KINDS) if k != "ip") + " else null end"
    found = docs.select(F.explode(F.expr(_blocks("text"))).alias("block")).withColumn("certain", F.expr(_certain("block.text")))
    wrong = found.withColumn("proposal", F.explode(F.expr(_open("block.text", "certain")))).select(
        F.lit(0.0).alias("label"), F.col("proposal.kind").alias("kind"), *columns(_described("block", "proposal"))
    )
    wrong = wrong.where("kind = 1 or " + by_kind(lambda k: f"({_refuted(k, 'hit', 'before', 'after')})"))
    # Twice the context, since a loose match may reach further than the strict one.
    strict = found.select("block", F.explode("certain").alias("s")).where(f"s.kind <> {KINDS.index('ip')}").selectExpr(
        "s.kind", "substring(block.around, block.lead + s.start + 1, s.end - s.start) as hit",
        f"right(substring(block.around, 1, block.lead + s.start), {2 * CONTEXT}) as before",
        f"substring(block.around, block.lead + s.end + 1, {2 * CONTEXT}) as after",
    )
    loose = strict.withColumn("hit", F.expr(by_kind(lambda k: _rewritten(k, "hit")))).selectExpr(
        "kind as true_kind", "length(before) as first", "length(before) + length(hit) as last", "concat(before, hit, after) as text"
    )
    loose = loose.withColumn("block", F.expr("named_struct('around', text, 'lead', 0)"))
    right = loose.withColumn("proposal", F.explode(F.expr(_open("text", _certain("text")))))
    right = right.where("proposal.start < last and proposal.end > first").select(
        F.expr("proposal.kind = true_kind").cast("double").alias("label"), F.col("proposal.kind").alias("kind"),
        *columns(_described("block", "proposal")),
    )
    aside = F.xxhash64("kind", "hit", "before", "after") % 4 == 0
    names = [f"f{i}" for i in range(N_FEATURES)]
    columns = [F.expr(e).cast("double").alias(n) for n, e in zip(names, _features("kind", "hit", "before", "after"), strict=True)]
    rows = wrong.unionByName(right).select("label", aside.alias("aside"), *columns)
    rows = rows.groupBy("label", "aside", *names).agg(F.count(F.lit(1)).cast("double").alias("n"))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).cache()
    try:
        learn = rows.where("not aside")
        if learn.select("label").distinct().count() < 2:
            return SpanModel()
        model = GBTClassifier(maxIter=trees, maxDepth=4, maxBins=16, seed=7, weightCol="n").fit(learn)
        score = " + ".join(f"{w:.6f}D * {_tree(t._java_obj.rootNode())}" for t, w in zip(model.trees, model.treeWeights, strict=True))
        judged = rows.where("aside").select("label", "n", F.array(*names).alias("f")).select("label", "n", F.expr(score).alias("score"))
        levels = judged.groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
        # Every score above the highest one that is wrong too often is good enough.
        poor = levels.where(F.col("right") < precision * F.col("n")).agg(F.max("score")).first()[0]
        good = levels if poor is None else levels.where(F.col("score") > poor)
        threshold = good.agg(F.min("score")).first()[0]
    finally:
        rows.unpersist()
    return SpanModel() if threshold is None else SpanModel(score, threshold - 1e-5)


def _find(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with ``found``: ``at``, ``text``, ``certain`` and ``spans`` of every block."""
    order = "(a, b) -> if(a.start <> b.start, a.start - b.start, a.kind - b.kind)"
    spans = "certain"
    if model and model.score:
        features = ", ".join(f"cast({e} as double)" for e in _features("p.kind", *_described("b", "p")))
        taken = f"filter({_open('b.text', 'certain')}, p -> exists(array(array({features})), f -> {model.score} >= {model.threshold}D))"
        spans = f"array_sort(concat(certain, {taken}), {order})"
    block = f"named_struct('at', b.at, 'text', b.text, 'certain', certain, 'spans', {spans})"
    certain = f"array_sort({_certain('b.text')}, {order})"
    return docs.withColumn("found", F.expr(f"transform({_blocks('text')}, b -> {_let('certain', certain, block)})"))


def find(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with ``certain`` and ``spans``, arrays of (kind, start, end) in
    code points with the end exclusive, ordered by start and kind; ``kind``
    counts in ``KINDS``.  ``spans`` adds to the certain ones the proposals that
    ``model`` takes and that overlap none of them.  A null or empty text has
    none.  Columns of ``docs`` with these two names are replaced."""
    docs = docs.drop("certain", "spans")
    found = _find(docs.select(F.struct("*").alias("doc"), "text"), model)
    whole = lambda name: F.expr(
        f"""coalesce(flatten(transform(found, b -> transform(b.{name}, s ->
            named_struct('kind', s.kind, 'start', b.at + s.start, 'end', b.at + s.end)))), cast(array() as array<{SPAN}>))"""
    )
    return found.select("doc.*", whole("certain").alias("certain"), whole("spans").alias("spans"))


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; of
    overlapping spans the first one names what covers them all.  Null texts
    stay null."""
    names = ", ".join(f"'<{k}>'" for k in KINDS)
    text = f"""array_join(transform(found, b -> if(size(b.spans) = 0, b.text, aggregate(b.spans,
        named_struct('at', 0, 'parts', cast(array() as array<string>)),
        (a, s) -> if(s.start < a.at, named_struct('at', greatest(a.at, s.end), 'parts', a.parts), named_struct(
            'at', s.end, 'parts', concat(a.parts, array(substring(b.text, a.at + 1, s.start - a.at), array({names})[s.kind])))),
        a -> concat(array_join(a.parts, ''), substring(b.text, a.at + 1))))), '')"""
    found = _find(docs.select(F.struct("*").alias("doc"), "text"), model)
    new = F.when(F.col("text").isNotNull(), F.expr(text))
    return found.select(*[new.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
