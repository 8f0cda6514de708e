"""Posts: parsing, and an exact top-1 edit-distance join to restaurant names.

The nearest-name join never compares every mention with every name:

1. Both sides are reduced to distinct strings; each name keeps its smallest
   ``business_id``, which is the tie-break the answer needs anyway.
2. Exact matches settle with an equi-join (distance 0).
3. Mentions within distance 1 of some name are found through deletion
   neighbourhoods: a string and all strings with one character deleted. Two
   strings at distance <= 1 always share such a variant, so an equi-join on
   variants finds every candidate, and ``levenshtein`` verifies it.
4. For distances of 2, 3 and 4, each name is cut into one piece more than there are
   edits, so one piece stays whole, and stands as far from its place as the edits before
   it allow. An equi-join on pieces finds every candidate.
5. The mentions still open resemble no name. They are compared within distances of 5, 6, 7
   and 8, then half as much again each time, with the names whose letters allow that
   distance: an edit changes how often one letter occurs by one, and another's by one the
   other way. Most pairs are ruled out by a few sums of numbers.

``levenshtein`` with threshold ``k`` verifies each candidate and stops early on the
others. A mention is settled in the first round where anything is within ``k``; the
round then holds every name that could beat it, so the result equals brute force. As ``k``
grows by small steps, few names are candidates in the round that settles a mention. Each
round deals its mentions or names out anew, as few bytes can mean much comparing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions import post_clean_text, post_mention, post_review_text
from venuelens.session import ensure_context_checkpoint_dir

#: Largest distance for which names are found by their pieces; beyond it pieces are too short to tell names apart.
_MOST_PIECED = 4
#: Letters counted together, chosen to occur about equally often; all others are one more group.
_LETTER_GROUPS = ["e", "a", "i", "o", "n", "r", "t", "s", "lc", "uh", "dm"]
#: Mentions that resemble no name and are sent to every task together; more of them meet the names in blocks.
_MENTIONS_AT_ONCE = 20_000
#: Up to this distance the next round allows one edit more, beyond it half as many again.
_SMALL_STEPS = 8


def parse_posts(posts: DataFrame) -> DataFrame:
    """Review text, trimmed mention, letters-only text and ``ok``/``no_mention``."""
    mention = post_mention(F.col("line"))
    status = F.when(F.coalesce(mention, F.lit("")) == "", F.lit("no_mention")).otherwise(F.lit("ok"))
    return posts.select("post_id", "user_id", post_review_text(F.col("line")).alias("review_text"),
                        mention.alias("mention"),
                        post_clean_text(F.col("line")).alias("clean_text"),
                        status.alias("status"))


def _one_deletions(col: str):
    """The string and every string with one character deleted."""
    s = F.col(col)
    dels = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(s), F.lit(1))),
                       lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)))
    return F.array_distinct(F.concat(F.array(s), dels))


def _pieces(length: Column, k: int) -> Column:
    """Number, start and size of the ``k + 1`` pieces of a string with ``length`` characters."""
    def edge(i):
        return F.floor(length * i / (k + 1)).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(k)), lambda i: F.struct(
        i.alias("piece"), edge(i).alias("start"), (edge(i + 1) - edge(i)).alias("size")))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sharing_a_piece(band: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """Pairs of a mention and a name within ``k`` edits, found by a piece of the name near its place.

    Some piece is whole with one edit in each piece before it on average, which leaves
    ``k - piece`` edits for what follows. Both bound how far the piece has moved. A pair
    comes once for every piece in common.
    """
    pieces = names.select("n", "business_id", "nl", F.inline(_pieces(F.col("nl"), k))).select(
        "n", "business_id", "nl", "piece", F.substr("n", F.col("start") + 1, F.col("size")).alias("part"))
    longer, after = F.col("ml") - F.col("nl"), k - F.col("piece")
    probes = (band.select("m", "ml", "nl", F.inline(_pieces(F.col("nl"), k)))
              .withColumn("first", F.greatest(F.lit(0), F.col("start") + F.greatest(-F.col("piece"), longer - after)))
              .withColumn("last", F.least(F.col("ml") - F.col("size"), F.col("start") + F.least(F.col("piece"), longer + after)))
              .where(F.col("first") <= F.col("last"))
              .withColumn("at", F.explode(F.sequence("first", "last")))
              .select("m", "nl", "piece", F.substr("m", F.col("at") + 1, F.col("size")).alias("part")))
    return probes.join(pieces, ["nl", "piece", "part"]).select(
        "m", "n", "business_id", F.levenshtein("m", "n", k).alias("distance")).where(F.col("distance") >= 0)


def _letters(text: str, name: str) -> list[Column]:
    """How many characters of each group of letters the text has, the last group being all others."""
    def without(letters: str) -> Column:
        return F.char_length(F.translate(F.col(text), letters, ""))

    counts = [F.char_length(text) - without(group) for group in _LETTER_GROUPS] + [without("".join(_LETTER_GROUPS))]
    return [count.cast("int").alias(f"{name}_{k}") for k, count in enumerate(counts)]


def _of_like_letters(open_: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """Pairs of a mention and a name within ``k`` edits, compared only where their letters allow it."""
    blocks = 1 + open_.count() // _MENTIONS_AT_ONCE
    own = open_.select("m", "ml", *_letters("m", "own")).repartition(blocks)
    names = names.select("n", "nl", "business_id", *_letters("n", "name")).repartition(_partitions(names))
    more = sum((F.greatest(F.col(f"own_{g}") - F.col(f"name_{g}"), F.lit(0)) for g in range(len(_LETTER_GROUPS) + 1)), F.lit(0))
    longer = F.col("ml") - F.col("nl")
    # What the name has more of is what the mention has more of, less the difference in length.
    alike = (F.abs(longer) <= k) & (more <= F.least(F.lit(k), longer + k))
    # One condition, as separate ones may be checked in any order.
    near = F.when(alike, F.levenshtein("m", "n", k)) >= 0
    return (F.broadcast(own) if blocks == 1 else own).join(names, near).select(
        "m", "n", "business_id", F.levenshtein("m", "n", k).alias("distance"))


def _best(pairs: DataFrame) -> DataFrame:
    """Per mention key the least (distance, business_id)."""
    return pairs.groupBy("m").agg(F.min(F.struct("distance", "business_id")).alias("b")).select(
        "m", F.col("b.distance").alias("distance"), F.col("b.business_id").alias("business_id"))


def nearest_names(mentions: DataFrame, names: DataFrame, fold_case: bool = False,
                  max_distance: int | None = None) -> DataFrame:
    """For each distinct ``mention``: the closest ``name``'s business and distance.

    ``mentions`` has a ``mention`` column; ``names`` has ``business_id`` and
    ``name``. Distance is Levenshtein in Unicode characters. Ties go to the
    smallest business_id.
    """
    ensure_context_checkpoint_dir(mentions.sparkSession)
    norm = (lambda c: F.lower(c)) if fold_case else (lambda c: c)
    m_keys = (mentions.select("mention", norm(F.col("mention")).alias("m"))
              .where(F.col("m").isNotNull()).distinct())
    todo = m_keys.select("m").distinct().withColumn("ml", F.char_length("m"))
    n_keys = (names.where(F.col("name").isNotNull())
              .groupBy(norm(F.col("name")).alias("n"))
              .agg(F.min("business_id").alias("business_id"))
              .withColumn("nl", F.char_length("n"))).checkpoint(eager=True)

    # Rounds 0 and 1: exact, then one-deletion neighbourhoods.
    exact = todo.join(n_keys, todo.m == n_keys.n).select(
        "m", F.lit(0).alias("distance"), "business_id")
    m_var = todo.select("m", F.explode(_one_deletions("m")).alias("v"))
    n_var = n_keys.select("n", "business_id", F.explode(_one_deletions("n")).alias("v"))
    near = (m_var.join(n_var, "v").select("m", "n", "business_id").distinct()
            .withColumn("distance", F.levenshtein("m", "n", 1))
            .where(F.col("distance") >= 0).select("m", "distance", "business_id"))
    settled = _best(exact.unionByName(near))
    settled = settled.checkpoint(eager=True)
    results = [settled]
    open_ = todo.join(settled.select("m"), "m", "left_anti").checkpoint(eager=True)

    # Once the band is as wide as the longest string, every pair is inside it, so
    # the loop always ends.
    bound = max(n_keys.agg(F.max("nl")).first()[0] or 0, open_.agg(F.max("ml")).first()[0] or 0)
    k = 2
    while open_.take(1):
        limit = k if max_distance is None else min(k, max_distance)
        band = open_.repartition(_partitions(open_)).select("m", "ml", F.explode(F.sequence(
            F.greatest(F.col("ml") - limit, F.lit(0)), F.col("ml") + limit)).alias("nl"))
        near = _sharing_a_piece(band, n_keys, limit) if limit <= _MOST_PIECED else _of_like_letters(open_, n_keys, limit)
        found = _best(near).checkpoint(eager=True)
        results.append(found)
        open_ = open_.join(found.select("m"), "m", "left_anti").checkpoint(eager=True)
        if (max_distance is not None and limit >= max_distance) or limit >= bound:
            break
        k += 1 if k < _SMALL_STEPS else k // 2

    best = results[0]
    for part in results[1:]:
        best = best.unionByName(part)
    if max_distance is not None:
        best = best.where(F.col("distance") <= max_distance)
    return m_keys.join(best, "m").select("mention", "business_id", "distance")


def match_posts(parsed: DataFrame, restaurants: DataFrame, fold_case: bool = False,
                max_distance: int | None = None) -> DataFrame:
    """Each ok post with its nearest restaurant (name as stored) and distance."""
    ok = parsed.where(F.col("status") == "ok")
    best = nearest_names(ok.select("mention"), restaurants.select("business_id", "name"),
                         fold_case, max_distance)
    return (ok.join(best, "mention")
            .join(restaurants.select("business_id", "name"), "business_id")
            .select("post_id", "user_id", "mention", "review_text", "clean_text",
                    "business_id", "name", F.col("distance").cast("int").alias("distance")))


def similar_names(restaurants: DataFrame, max_distance: int) -> DataFrame:
    """Names of one city that differ by ``max_distance`` edits at most, and names borne twice or more.

    Returns (city_key, name_a, name_b, distance, restaurants_a, restaurants_b), each
    unordered pair once with the smaller name first. Of two names within that distance, the
    longer one has a piece that the other holds unchanged near its place, so only names that
    share such a piece are compared. A piece's text is part of the key, which deals a big
    city's names out to many tasks.
    """
    names = (restaurants.where(F.col("name").isNotNull()).groupBy("city_key", "name")
             .agg(F.count(F.lit(1)).alias("restaurants")).withColumn("length", F.char_length("name")))
    pieces = names.select("city_key", F.col("name").alias("longer"), "length", F.inline(_pieces(F.col("length"), max_distance))).select(
        "city_key", "longer", "length", "piece", F.substr("longer", F.col("start") + 1, F.col("size")).alias("part"))
    probes = (names.select("city_key", F.col("name").alias("other"), F.col("length").alias("own"), F.explode(
                  F.sequence(F.col("length"), F.col("length") + max_distance)).alias("length"))
              .select("*", F.inline(_pieces(F.col("length"), max_distance)))
              .withColumn("at", F.explode(F.sequence(F.col("start") - max_distance, F.col("start") + max_distance)))
              .where((F.col("at") >= 0) & (F.col("at") + F.col("size") <= F.col("own")))
              .select("city_key", "other", "length", "piece", F.substr("other", F.col("at") + 1, F.col("size")).alias("part")).distinct())
    pairs = (probes.join(pieces, ["city_key", "length", "piece", "part"]).where(F.col("longer") != F.col("other"))
             .withColumn("distance", F.levenshtein("longer", "other", max_distance)).where(F.col("distance") >= 0)
             .select("city_key", F.least("longer", "other").alias("name_a"), F.greatest("longer", "other").alias("name_b"), "distance")
             .distinct())

    def borne(name: str, count: str) -> DataFrame:
        return names.select("city_key", F.col("name").alias(name), F.col("restaurants").alias(count))

    chains = names.where(F.col("restaurants") > 1).select(
        "city_key", F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("distance"),
        F.col("restaurants").alias("restaurants_a"), F.col("restaurants").alias("restaurants_b"))
    return (pairs.join(borne("name_a", "restaurants_a"), ["city_key", "name_a"])
            .join(borne("name_b", "restaurants_b"), ["city_key", "name_b"]).select(*chains.columns).unionByName(chains))
