"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Everything here is a built-in column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.session import cut_lineage

#: Kind, pattern, the group whose length counts, and that length at least. In this order at one place. Only of
#: the first may a match be too short; it still uses up its text.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
)
#: What the tests look at: long strings of the alphabets that credentials are written in.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
_LOWER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
_ALL = _LOWER.upper() + _LOWER + _DIGITS + "+/-_"
#: Alphabet, and the form of a string in it. The first that fits is taken; characters outside the alphabet only separate.
ENCODINGS = (
    ("0123456789ABCDEF", "^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+(?:-[0-9A-F]+)*+$"),
    ("0123456789abcdef", "^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+(?:-[0-9a-f]+)*+$"),
    (_LOWER.upper() + "234567", "^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$"),
    (_LOWER + "234567", "^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+=*$"),
    (_LOWER.upper() + _DIGITS, "^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+(?:[-_][A-Z0-9]+)*+=*$"),
    (_LOWER + _DIGITS, "^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+(?:[-_][a-z0-9]+)*+=*$"),
    (_LOWER, "^[a-z]+(?:[-_][a-z]+)*+=*$"),
    (_LOWER.upper(), "^[A-Z]+(?:[-_][A-Z]+)*+=*$"),
    (_LOWER.upper() + _LOWER, "^[A-Za-z]+(?:[-_][A-Za-z]+)*+=*$"),
    (_ALL, ""),
)
#: Characters of its alphabet that a string needs for the tests.
LEAST_CODES = 16
#: Frequent pairs of letters in words. They make up about half of the pairs in a text, and few of those in random strings.
PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le "
    "ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur"
).split()
#: Share of random strings among those set aside as not random, for each class of length.
FALSE_DISCOVERY_RATE = 0.01


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text.

    A long string is a secret too unless the tests show it is not random: chi-squared for the use of its
    alphabet, the number of runs above and below the middle, the correlation of neighbours, and the number
    of letter pairs that are frequent in words. Of all strings of a length class, those are set aside that the
    Benjamini-Hochberg rule rejects at ``FALSE_DISCOVERY_RATE``.

    Returns one row per row of ``docs``: the id, ``known`` (spans of ``KINDS``) and ``spans`` (with the
    random strings, kind ``random``, that touch none of them). A span has ``start`` and ``end`` in code
    points, end exclusive, ``rank`` of its kind and ``kind``. A null text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.flatten(F.array(*(_spans(text, pattern, i, kind, group, least) for i, (kind, pattern, group, least) in enumerate(KINDS))))
    strings = _spans(text, CANDIDATE, len(KINDS), "random", 0, 20)
    found = docs.select(F.col(id_col).alias("id"), F.sort_array(known).alias("known"), strings.alias("strings"))
    # Known keys without a name lie inside a string; only named ones need their places compared.
    bare = "|".join(pattern for _, pattern, _, _ in KINDS[1:])
    named = F.filter("known", lambda k: k["rank"] == 0)
    free = F.filter("strings", lambda s: ~s["value"].rlike(bare) & ~F.exists("named", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    found = cut_lineage(found.withColumn("named", named).withColumn("strings", free).drop("named").withColumn("row", F.monotonically_increasing_id()))

    tested = _tested(found.select("row", F.explode("strings").alias("s")))
    random = tested.groupBy("row").agg(F.collect_list(F.struct("s.start", "s.rank", "s.end", "s.kind")).alias("random"))
    return found.join(random, "row", "left").select(
        F.col("id").alias(id_col), "known", F.sort_array(F.concat("known", F.coalesce("random", _none()))).alias("spans")
    )


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _spans(text: Column, pattern: str, rank: int, kind: str, group: int, least: int) -> Column:
    """All matches that are long enough. What lies between the matches gives their places."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), parts.alias("part"))
    spans = F.aggregate(
        F.filter(pairs, lambda p: p["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), _none("value:string").alias("out")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["gap"]) + F.length(p["hit"])).alias("at"),
            F.when(
                F.length(p["part"]) >= least,
                F.concat(done["out"], F.array(F.struct(
                    (done["at"] + F.length(p["gap"])).alias("start"), F.lit(rank).alias("rank"),
                    (done["at"] + F.length(p["gap"]) + F.length(p["hit"])).alias("end"), F.lit(kind).alias("kind"), p["hit"].alias("value"),
                ))),
            ).otherwise(done["out"]).alias("out"),
        ),
    )["out"]
    if kind == "random":
        return F.when(text.rlike(pattern), spans).otherwise(_none("value:string"))
    return F.when(text.rlike(pattern), F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))).otherwise(_none())


def _none(*more: str) -> Column:
    fields = ",".join(("start:int", "rank:int", "end:int", "kind:string", *more))
    return F.expr(f"cast(array() as array<struct<{fields}>>)")


def _pair_share(alphabet: str) -> float:
    """The share of ``PAIRS`` among all pairs of characters of the alphabet, without case."""
    return sum((a + b).lower() in PAIRS for a in alphabet for b in alphabet) / len(alphabet) ** 2


def _tested(strings: DataFrame) -> DataFrame:
    """The strings that the tests leave as random."""
    # Names and numbers often stand before the random part.
    longest = "aggregate(split(s.value, '[-_=]'), '', (most, x) -> if(length(x) > length(most), x, most))"
    alphabet = F.coalesce(*(F.when(F.col("value").rlike(form), F.lit(letters)) for letters, form in ENCODINGS))
    expected_pairs = F.coalesce(*(F.when(F.col("alphabet") == letters, F.lit(_pair_share(letters))) for letters, _ in ENCODINGS))
    # Spark would put what a value is made of in place of the value, and make it anew for each item of a list.
    lettered = cut_lineage(
        strings.withColumn("value", F.expr(f"if(length({longest}) >= {LEAST_CODES}, {longest}, s.value)")).withColumns({"alphabet": alphabet, "letters": F.expr("filter(split(value, ''), c -> c <> '')")})
    )
    coded = (
        lettered
        .withColumn("codes", F.expr("filter(transform(letters, c -> locate(c, alphabet) - 1), c -> c >= 0)"))
        .withColumns({"n": F.size("codes"), "k": F.length("alphabet"), "pair_share": expected_pairs}).where(F.col("n") >= LEAST_CODES)
    )
    squares = "aggregate(transform(array_distinct(codes), c -> size(filter(codes, x -> x = c))), 0D, (t, m) -> t + m * m)"
    high = "transform(codes, c -> c * 2 >= k)"
    shares = cut_lineage(
        cut_lineage(coded).withColumns({"chi": F.expr(f"{squares} * k / n - n"), "high": F.expr(high), "mean": F.expr("aggregate(codes, 0D, (t, c) -> t + c) / n")})
    )
    moments = (
        shares.withColumns({
            "above": F.expr("cast(size(filter(high, h -> h)) as double)"),
            "runs": F.expr("1 + size(filter(sequence(1, n - 1), i -> high[i] <> high[i - 1]))"),
            "pairs": F.expr(f"size(filter(sequence(1, size(letters) - 1), i -> locate(lower(letters[i - 1] || letters[i]), '{' '.join(PAIRS)}') > 0))"),
            "spread": F.expr("aggregate(codes, 0D, (t, c) -> t + (c - mean) * (c - mean))"),
            "together": F.expr("aggregate(sequence(1, n - 1), 0D, (t, i) -> t + (codes[i] - mean) * (codes[i - 1] - mean))"),
        })
        .withColumn("expected", F.expr("1 + 2 * above * (n - above) / n"))
    )
    scores = {
        "z_use": "(pow(greatest(chi, 0) / (k - 1), 1 / 3D) - (1 - 2 / (9D * (k - 1)))) / sqrt(2 / (9D * (k - 1)))",
        "z_runs": "abs(runs - expected) / sqrt(greatest((expected - 1) * (expected - 2) / (n - 1), 0.01))",
        "z_serial": "abs(together / greatest(spread, 0.01) + 1D / n) * sqrt(n)",
        "z_pairs": "(pairs - n * pair_share) / sqrt(greatest(n * pair_share * (1 - pair_share), 1))",
    }
    worst = moments.withColumns({name: F.expr(e) for name, e in scores.items()}).withColumn("z", F.greatest(*scores))
    tail = "1 / (1 + exp(1.5976 * z + 0.070566 * z * z * z))"
    tests = worst.withColumn("p", F.expr(f"greatest(least(8 * {tail}, 1D), 1e-12)")).select(
        "row", "s", F.expr("cast(floor(log2(n)) as int)").alias("length_class"), F.expr("cast(ceil(10 * log10(p)) as int)").alias("tenth")
    )
    counts = tests.groupBy("length_class", "tenth").count()
    up_to = Window.partitionBy("length_class").orderBy("tenth")
    ranked = counts.select("length_class", "tenth", F.sum("count").over(up_to).alias("rank"), F.sum("count").over(Window.partitionBy("length_class")).alias("all"))
    limits = ranked.where(F.expr(f"pow(10, tenth / 10D) * all <= rank * {FALSE_DISCOVERY_RATE}")).groupBy("length_class").agg(F.max("tenth").alias("limit"))
    return tests.join(limits, "length_class", "left").where("limit is null or tenth > limit").select("row", "s")
