"""An exact, size-aware Jaccard similarity self-join on word shingles.

1. Deduplicate identical shingle sets, and prune sets with too many unshared shingles to reach the threshold.
2. Sort each remaining set's shared shingles, rarest first, for prefix filtering. Two matching sets have their first
   common shingle within both prefixes, and their second at most one position past the end of each prefix.
3. Build an inverted index. Large sets are indexed by each prefix shingle, and small sets by each two-element subset of
   their prefix. Subsets produce more postings, but far shorter posting lists when a set has only frequent shingles.
   The size boundary between small and large sets is chosen to minimise the estimated cost.
4. Verify the candidate pairs: sets that share a posting list and have enough shingles remaining to match.

The division by size follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).
"""

from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.components import connected_components, relabel
from fitloom.llm.documents import row_key, unnest_document, nest_document
from fitloom.llm.shingles import set_summary, shingle_set, count_unshared_shingles
from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Oversampling factor: check this many times as many shingles as must be unshared to prune a set.
EVIDENCE_MARGIN = 2.5
# Approximate cost of writing and shuffling one posting, relative to scanning one.
ENTRY_COST = 100
# Postings with the same list, size and reach are salted across this many join keys.
STRIPES = 64
FREQUENCY_SHIFT = 57
# Parity sketch size in 64-bit words. Each shared shingle flips one bit, so the Hamming distance between two sketches
# is a lower bound on the number of shingles in which the sets differ.
PARITY_WORDS = 8


class JaccardJoin:
    """A self-join that links documents (``doc_id``, ``text``) with a Jaccard similarity of at least ``min_percent``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle set holds the distinct n-grams of
    ``shingle_words`` words in the full text, or a single shingle if there are fewer words. A null or wordless text has
    an empty set and matches nothing. Duplicate rows are treated like any other exact duplicates. Rows that share an id
    are still compared by their own texts, and null ids sort last. Other columns are ignored, and an empty input has no
    links.

    ``boundary`` is the size of the largest set indexed by subsets. It affects performance only, never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        shingle_words: int = SHINGLE_WORDS,
        min_percent: int = MIN_PERCENT,
        boundary: int | None = None,
    ):
        if shingle_words < 1 or not 50 < min_percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and min_percent must be over 50 and at most 100"
            )
        self._percent = min_percent
        summaries = docs.select(
            row_key(), set_summary("text", shingle_words).alias("set")
        )
        self._members = materialize(summaries.select("key", "set.*"))
        self._sets = materialize(self._distinct_sets(docs, shingle_words))
        self._ordered = materialize(self._shared_shingles(docs, shingle_words))
        self.boundary = self._cheapest_boundary() if boundary is None else boundary

    def links(self) -> DataFrame:
        """Return matching pairs of distinct sets: ``left_id``, ``right_id`` (their smallest ids) and ``jaccard``."""
        pairs = self._all_links
        for side in "ab":
            pairs = lookup_join(
                pairs,
                self._sets.selectExpr(f"set AS {side}", f"key AS key_{side}"),
                side,
            )
        id_exprs = (
            "least(key_a, key_b).doc_id AS left_id",
            "greatest(key_a, key_b).doc_id AS right_id",
        )
        return pairs.selectExpr(*id_exprs, "jaccard")

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches.

        Exact duplicates are counted without generating their pairs.
        """
        directed_edges = self._all_links.selectExpr(
            "stack(2, a, b, b, a) AS (set, partner)"
        )
        weighted_edges = lookup_join(
            directed_edges, self._sets.selectExpr("set AS partner", "n_rows"), "partner"
        )
        neighbour_counts = weighted_edges.groupBy("set").agg(
            F.sum("n_rows").alias("n_partners")
        )
        n_links_expr = "n_rows - 1 + coalesce(n_partners, 0) AS n_links"
        counts_by_set = materialize(
            self._sets.join(neighbour_counts, "set", "left").selectExpr(
                "digest", n_links_expr
            )
        )
        counts_by_row = lookup_join(self._members, counts_by_set, "digest", "left")
        return counts_by_row.selectExpr(
            "key.doc_id AS doc_id", "coalesce(n_links, 0) AS n_links"
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id``.

        The last two are the smallest id in its connected component and the smallest id with the same shingle set.
        """
        labels = materialize(
            self._groups().selectExpr("digest", "key AS representative", "first")
        )
        return lookup_join(self._members, labels, "digest", "left").selectExpr(
            "key.doc_id AS doc_id",
            "size AS n_shingles",
            "coalesce(first, key).doc_id AS component_id",
            "coalesce(representative, key).doc_id AS representative_id",
        )

    def verdicts(self) -> DataFrame:
        """Return each exact or near duplicate's ``key`` and whether it ``is_first`` in its component."""
        groups = materialize(
            self._groups().filter("n_rows > 1").select("digest", "first")
        )
        return (
            lookup_join(self._members, groups, "digest")
            .selectExpr("key", "key = first AS is_first")
            .distinct()
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        """All matching pairs of sets. Among near duplicates, this is far more than ``_groups`` needs to compare."""
        postings = self._list_entries().withColumn("group", F.col("set"))
        return materialize(self._verified(self._scan_lists(postings, postings)))

    @property
    def _min_overlap(self) -> Column:
        return F.expr(f"({self._percent} * size + 99) DIV 100")

    @property
    def _front_length(self) -> Column:
        return (F.size("shared") - self._min_overlap + 1).cast("int")

    def _distinct_sets(self, docs: DataFrame, shingle_words: int) -> DataFrame:
        """Return the sets that have duplicates or ``may_link``, with a ``set`` id, smallest ``key`` and ``n_rows``."""
        n_shingles = self._members.agg(F.sum("size")).first()[0] or 0
        sample_fraction = min(1.0, EVIDENCE_MARGIN * (100 - self._percent) / 100)
        rows_by_set = self._members.filter("size > 0").groupBy("digest", "tag", "size")
        has_tag_collision = F.count("*").over(Window.partitionBy("tag")) > 1
        return (
            rows_by_set.agg(F.min("key").alias("key"), F.count("*").alias("n_rows"))
            .join(
                count_unshared_shingles(
                    docs, shingle_words, sample_fraction, n_shingles
                ),
                "tag",
                "left",
            )
            .fillna(0, "n_unshared")
            .withColumn(
                "may_link",
                (F.col("size") - F.col("n_unshared") >= self._min_overlap)
                | has_tag_collision,
            )
            .filter("may_link OR n_rows > 1")
            .select(
                F.monotonically_increasing_id().alias("set"),
                "digest",
                "size",
                "key",
                "n_rows",
                "may_link",
            )
        )

    def _shared_shingles(self, docs: DataFrame, shingle_words: int) -> DataFrame:
        """Return each candidate ``set`` with its ``size`` and its ``shared`` shingles in ascending order.

        The high bits of each returned shingle hold the log of its set frequency, so rare shingles sort first.
        """
        eligible = self._sets.filter("may_link").select("key", "set", "size")
        texts = (
            lookup_join(docs.select(row_key(), "text"), eligible, "key")
            .drop("key")
            .dropDuplicates(["set", "size"])
        )
        shingle_sets = texts.select(
            "set", "size", shingle_set("text", shingle_words).alias("shingles")
        )
        shingles = shingle_sets.select(
            "set", "size", F.explode("shingles").alias("shingle")
        )
        counts = shingles.groupBy("shingle").count().filter("count > 1")
        # Materialise the counts so both join sides are shuffled, which lets Spark split a skewed shingle across tasks.
        log_counts = materialize(
            counts.select("shingle", F.floor(F.log2("count")).alias("level"))
        )
        sort_key = F.shiftleft("level", FREQUENCY_SHIFT) + F.shiftrightunsigned(
            "shingle", 64 - FREQUENCY_SHIFT
        )
        by_set = shingles.join(log_counts, "shingle").groupBy("set", "size")
        word_idx = F.pmod(F.shiftright("shingle", 6), PARITY_WORDS)
        bit = F.expr("shiftleft(1L, int(shingle & 63))")
        parity = F.array(
            *(
                F.bit_xor(F.when(word_idx == n, bit).otherwise(0))
                for n in range(PARITY_WORDS)
            )
        )
        sorted_sets = by_set.agg(
            F.sort_array(F.collect_list(sort_key)).alias("shared"),
            parity.alias("parity"),
        )
        return sorted_sets.filter(self._front_length > 0)

    def _cheapest_boundary(self) -> int:
        """Choose the size boundary that best trades the cost of indexing subsets against the list scans it saves.

        Costs are estimated in logarithmic size buckets, four per doubling. A subset's posting list is shorter than a
        shingle's by the probability that two sets sharing one shingle also share the next, measured at the end of the
        prefixes. That probability is close to 1 for near duplicates, so they do not benefit from subsets.
        """
        prefix_length = self._front_length
        list_lengths = F.transform(
            self._front(),
            lambda shingle: F.pow(2, F.shiftright(shingle, FREQUENCY_SHIFT)),
        )
        scan_cost = F.aggregate(list_lengths, F.lit(0.0), lambda acc, x: acc + x)
        size_bucket = F.floor(4 * F.log2("size")).alias("band")
        subsets_per_shingle = (prefix_length + 1) / 2
        last_shingle = F.get("shared", prefix_length - 1).alias("last")
        next_shingle = F.get("shared", prefix_length)
        by_subset = self._ordered.groupBy(size_bucket, last_shingle, next_shingle).agg(
            F.count("*").alias("n_sets"),
            F.max("size").alias("size"),
            F.sum(
                ENTRY_COST * (subsets_per_shingle - 1) * prefix_length - scan_cost
            ).alias("extra_cost"),
            F.sum(subsets_per_shingle * scan_cost).alias("unshortened"),
        )
        extra_cost = F.expr(
            "sum(extra_cost) + sum(n_sets * unshortened) / sum(n_sets) AS extra_cost"
        )
        by_shingle = by_subset.groupBy("band", "last").agg(
            F.max("size").alias("size"), extra_cost
        )
        by_bucket = by_shingle.groupBy("band").agg(F.max("size"), F.sum("extra_cost"))
        _, sizes, extra_costs = zip((None, 0, 0.0), *sorted(by_bucket.collect()))
        return min(zip(accumulate(extra_costs), sizes))[1]

    def _front(self, further: int = 0) -> Column:
        return F.slice("shared", 1, self._front_length + further)

    def _list_entries(self) -> DataFrame:
        """Build the inverted index: the postings of every list with multiple sets, each with its list's ``leader``.

        A posting's ``reach`` is the size of the largest set it could match using the shingles from its position on. The
        leader has the highest ratio of reach to size, so among near duplicates it is the least edited.
        """
        can_match_large = F.col("size") * 100 >= (self.boundary + 1) * self._percent
        sets = self._ordered.withColumn("n_shared", F.size("shared"))
        shingle_postings = (
            sets.filter(can_match_large)
            .select(
                "set",
                "size",
                "n_shared",
                F.posexplode(self._front()).alias("place", "list"),
            )
            .selectExpr("list", "set", "size", "n_shared - place AS n_left")
        )
        subset_postings = (
            sets.filter(F.col("size") <= self.boundary)
            .withColumn("front", self._front(further=1))
            .selectExpr(
                "set",
                "size",
                "n_shared",
                "front",
                "posexplode(front) AS (place, second)",
            )
            .withColumn("first", F.explode(F.slice("front", 1, "place")))
            .selectExpr(
                "xxhash64(first, second) AS list",
                "set",
                "size",
                "n_shared - place + 1 AS n_left",
            )
        )
        max_match_size = F.expr(
            f"{100 + self._percent}L * n_left DIV {self._percent} - size"
        )
        postings = (
            shingle_postings.unionByName(subset_postings)
            .withColumn("reach", max_match_size)
            .drop("n_left")
        )
        leader_score = F.struct(
            (F.col("reach") / F.col("size")).alias("standing"), "set", "size", "reach"
        )
        leaders = postings.groupBy("list").agg(
            F.max(leader_score).alias("leader"), F.count("*").alias("n_sets")
        )
        return materialize(
            postings.join(
                materialize(leaders.filter("n_sets > 1").drop("n_sets")), "list"
            )
        )

    def _scan_lists(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Pair each probe with its list's size-compatible postings from other groups, as candidates ``a`` and ``b``.

        A probe scans its list's distinct (size, reach, salt) buckets, whose number does not grow with the list, and is
        joined only to the postings in compatible buckets. Within that join, parity sketches prune most false positives
        before any full set is fetched.
        """
        sketch_expr = "struct(size - size(shared) AS n_own, parity) AS sketch"
        sketches = materialize(self._ordered.selectExpr("set", sketch_expr))
        index = postings.selectExpr(
            "list",
            f"named_struct('size', size, 'reach', reach, 'stripe', pmod(xxhash64(set), {STRIPES})) AS shape",
            "set AS other",
            "group AS other_group",
        )
        buckets = materialize(index.select("list", "shape").distinct())
        compatible = probes.join(buckets, "list").filter(
            "size <= shape.reach AND shape.size <= reach"
        )
        index = lookup_join(index, sketches.toDF("other", "other_sketch"), "other")
        pairs = (
            lookup_join(compatible, sketches, "set")
            .join(index, ["list", "shape"])
            .filter("group <> other_group")
        )
        hamming_terms = (
            f"bit_count(sketch.parity[{n}] ^ other_sketch.parity[{n}])"
            for n in range(PARITY_WORDS)
        )
        min_diff = F.expr(
            " + ".join(["sketch.n_own", "other_sketch.n_own", *hamming_terms])
        )
        filtered = pairs.filter(
            (100 + self._percent) * min_diff
            <= (100 - self._percent) * F.expr("size + shape.size")
        )
        return filtered.selectExpr(
            "least(set, other) AS a", "greatest(set, other) AS b"
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact ``jaccard`` similarity."""
        for side in "ab":
            sets = self._ordered.selectExpr(
                f"set AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
            )
            pairs = pairs.join(sets, side)
        overlaps = pairs.withColumn(
            "n_both", F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
        )
        union_size = F.expr("size_a + size_b - n_both")
        matches = overlaps.filter(100 * F.col("n_both") >= self._percent * union_size)
        return matches.select("a", "b", (F.col("n_both") / union_size).alias("jaccard"))

    def _groups(self) -> DataFrame:
        """Return each set's ``digest`` and ``key``, with the ``first`` key and ``n_rows`` of its connected component.

        Each set is first compared with its highest-scoring leader, which clusters most near duplicates at one
        comparison per set. A posting list is then probed only by the sets outside its leader's cluster. This preserves
        the components, because two sets that are both connected to the leader need no direct edge.
        """
        postings = self._list_entries()
        leader_candidates = postings.filter(
            "set <> leader.set AND size <= leader.reach AND leader.size <= reach"
        )
        leader_pairs = leader_candidates.groupBy(F.col("set").alias("a")).agg(
            F.max("leader").set.alias("b")
        )
        initial_clusters = connected_components(self._verified(leader_pairs))

        grouped = postings.selectExpr(
            "list",
            "set",
            "size",
            "reach",
            "set AS group",
            "leader.set AS leading_group",
        )
        grouped = relabel(grouped, "group", initial_clusters)
        probes = relabel(grouped, "leading_group", initial_clusters).filter(
            "group <> leading_group"
        )
        cross_cluster_edges = self._verified(self._scan_lists(probes, grouped)).select(
            "a", "b"
        )
        components = connected_components(cross_cluster_edges.union(initial_clusters))

        sets = relabel(
            self._sets.withColumn("group", F.col("set")), "group", components
        )
        component_stats = sets.groupBy("group").agg(
            F.min("key").alias("first"), F.sum("n_rows").alias("n_rows")
        )
        return lookup_join(
            sets.select("group", "digest", "key"), materialize(component_stats), "group"
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each ``JaccardJoin`` component unchanged.

    Identical rows are reduced to one. Documents without words match nothing, so they are all kept.
    """
    keep_flags = JaccardJoin(
        docs, shingle_words=shingle_words, min_percent=min_percent
    ).verdicts()
    joined = lookup_join(
        nest_document(docs, row_key()), materialize(keep_flags), "key", "left"
    )
    return unnest_document(
        joined.filter("is_first IS NULL").unionByName(
            joined.filter("is_first").dropDuplicates(["key"])
        )
    )
