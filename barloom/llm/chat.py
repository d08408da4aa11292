"""Convert reply trees into training conversations.

Each message references its parent, so a thread is a tree and every root-to-leaf path is one conversation. Pointer
doubling with self-joins computes each path's length and score in a logarithmic number of steps. The best paths are
expanded using the same ancestor tables, and only then joined to their texts and formatted. Conversations are written
in parts with a bounded number of turns, so that no task has to hold a very long one in memory.

The self-joins shuffle only ids and scores. The texts of normal-sized threads are shuffled once, by thread, regardless
of the number of threads. Those of very long threads are partitioned by message and then by part;
:func:`run_with_skew_split` processes the two cases separately.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, comma_join, literal
from barloom.operators.ranking import last_per_key, add_global_row_number
from barloom.operators.skew import GroupSizes, salted_join
from barloom.session import materialize, materialize_with_metrics

BRANCH_KEY = ("conv_id", "branch")
# Maximum turns per part of a formatted conversation. All but the longest conversations fit in a single part.
TURNS_PER_PART = 1024

_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_POSITION_COLUMNS = ["branch", "branch_score", "n_turns", "turn"]


def turns_to_messages(turns_df: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages whose parent is the previous row.

    Every row with a ``conv_id`` becomes a message, including duplicates. Null turns sort last. Ties are broken by role
    and then by a hash of the text, so that jobs needing only the parent links shuffle no text. Conversations too large
    for one task are numbered using range partitioning. Other columns are ignored.
    """
    valid_df = turns_df.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "role",
        "unhex(md5(text)) AS digest",
        "text",
    )
    order_by = ["is_unnumbered", "turn", "role", "digest"]
    sizes = GroupSizes.measure(valid_df, ["conv_id"])
    row_number = f"bigint(row_number() OVER (PARTITION BY conv_id ORDER BY {comma_join(order_by)}))"
    if sizes.is_skewed:
        short_df, long_df = (
            valid_df.join(sizes.large, "conv_id", how) for how in ("anti", "semi")
        )
        long_numbered_df = add_global_row_number(
            long_df, ["conv_id", *order_by], "message_id", sizes.total
        )
        numbered_df = add_columns(short_df, message_id=row_number).unionByName(
            long_numbered_df
        )
    else:
        numbered_df = add_columns(valid_df, message_id=row_number)
    return numbered_df.selectExpr(
        *_MESSAGE_KEY,
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def _build_ancestor_tables(edges_df: DataFrame, is_skewed: bool) -> list[DataFrame]:
    """Build tables where level ``k`` holds each message's ``2 ** k``-th ``ancestor``, path length and path score.

    A message last appears in the level where it reaches its root. Messages in or below a reply cycle never reach one.
    """
    level_df, n_pending = materialize_with_metrics(edges_df, "count(ancestor)")
    levels = [level_df]
    join_keys = ["conv_id", "ancestor"]
    prev_n_pending = None
    while n_pending not in (0, prev_n_pending):
        pending_df = level_df.filter("ancestor IS NOT NULL")
        all_df = pending_df.unionByName(_get_rooted_messages(levels))
        ancestors_df = all_df.selectExpr(
            "conv_id",
            "struct(ancestor, n_turns, total) AS up",
            "message_id AS ancestor",
        )
        joined_df = (
            salted_join(pending_df, ancestors_df, join_keys, ["message_id"], "left")
            if is_skewed
            else pending_df.join(ancestors_df, join_keys, "left")
        )
        next_level_df = add_columns(
            joined_df,
            ancestor="up.ancestor",
            n_turns="n_turns + nvl(up.n_turns, 0)",
            total="total + nvl(up.total, 0)",
        )
        prev_n_pending = n_pending
        level_df, n_pending = materialize_with_metrics(
            next_level_df.drop("up"), "count(ancestor)"
        )
        levels.append(level_df)
    return levels


def _get_rooted_messages(levels: list[DataFrame]) -> DataFrame:
    """Return the messages resolved to their root, with the length and score of the full path."""
    return reduce(DataFrame.unionByName, levels).filter("ancestor IS NULL")


def _join_paths_by_thread(texts_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Add path positions to the messages of short threads, joining on ``conv_id`` to keep each thread in one task."""
    positions_df = aggregate(
        paths_df,
        ["conv_id"],
        places=f"collect_list(struct(message_id AS id, {comma_join(_BRANCH_POSITION_COLUMNS)}))",
    )
    message_positions = "inline(filter(places, place -> place.id = message_id))"
    return texts_df.join(positions_df, "conv_id").selectExpr(
        "conv_id", "role", "text", message_positions
    )


def select_best_branches(messages_df: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the turns of each thread's top ``n_branches`` root-to-leaf paths.

    Takes rows of ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Returns ``conv_id``,
    ``branch`` (1-based rank), ``branch_score`` (mean message score), ``n_turns``, ``turn`` (0-based), ``role`` and
    ``text``. Ties are broken by the longer path, then by the smaller leaf id.

    A message with a null or missing parent is a root. Null and NaN scores count as 0. Messages with a null ``conv_id``
    or ``message_id``, and those in or below a reply cycle, are dropped. Rows with the same ids are deduplicated,
    keeping the last by score, parent, role and text. Other columns are ignored.
    """
    scored_df = messages_df.dropna(subset=_MESSAGE_KEY).selectExpr(
        *_MESSAGE_KEY,
        "parent_id",
        "role",
        "text",
        "coalesce(nanvl(double(score), 0D), 0D) AS score",
    )
    sizes = GroupSizes.measure(
        messages_df.filter("conv_id IS NOT NULL"), ["conv_id"], TURNS_PER_PART
    )
    edges_df = last_per_key(scored_df, _MESSAGE_KEY, ["score", "parent_id"]).selectExpr(
        *_MESSAGE_KEY, "parent_id AS ancestor", "1L AS n_turns", "score AS total"
    )
    levels = _build_ancestor_tables(edges_df, sizes.is_skewed)

    parents_df = levels[0].selectExpr("conv_id", "ancestor AS message_id").distinct()
    leaves_df = _get_rooted_messages(levels).join(parents_df, _MESSAGE_KEY, "left_anti")
    rank = "row_number() OVER (PARTITION BY conv_id ORDER BY total / n_turns DESC, n_turns DESC, message_id)"
    paths_df = leaves_df.selectExpr(
        *_MESSAGE_KEY,
        f"{rank} AS branch",
        "total / n_turns AS branch_score",
        "n_turns",
        "n_turns - 1 AS turn",
    ).filter(f"branch <= {n_branches}")
    for power, level_df in reversed(list(enumerate(levels[:-1]))):
        ancestors_df = level_df.filter("ancestor IS NOT NULL").select(
            *_MESSAGE_KEY, "ancestor"
        )
        expanded_df = paths_df.join(ancestors_df, _MESSAGE_KEY, "left").selectExpr(
            "conv_id",
            *_BRANCH_POSITION_COLUMNS,
            "posexplode(array(message_id, ancestor)) AS (jumped, message_id)",
        )
        paths_df = add_columns(
            expanded_df.filter("message_id IS NOT NULL"),
            turn=f"turn - jumped * {1 << power}L",
        )

    texts_df = last_per_key(
        scored_df, _MESSAGE_KEY, ["score", "parent_id", "role", "text"]
    )
    best_paths_df = materialize(paths_df)
    turns_df = (
        texts_df.join(best_paths_df, _MESSAGE_KEY)
        if sizes.is_skewed
        else _join_paths_by_thread(texts_df, best_paths_df)
    )
    return turns_df.select("conv_id", *_BRANCH_POSITION_COLUMNS, "role", "text")


def run_with_skew_split(
    df: DataFrame, job: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``job`` separately on normal-sized and very long threads. It must process each ``conv_id`` independently.

    Equivalent to a single run over all rows with a ``conv_id``, but only long threads incur the cost of skew handling.
    """
    df = df.filter("conv_id IS NOT NULL")
    sizes = GroupSizes.measure(df, ["conv_id"], TURNS_PER_PART)
    if not sizes.is_skewed:
        return job(df)
    short_df, long_df = (
        df.join(sizes.large, "conv_id", how) for how in ("anti", "semi")
    )
    return job(short_df).unionByName(job(long_df))


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped to prevent marker injection: backslashes are doubled, and a backslash is inserted after
    the first character of every marker and every string in ``also_escaped`` (the control tokens of other templates).
    """

    start: str = "<|turn|>"
    separator: str = "<|text|>"
    end: str = "<|end|>"
    also_escaped: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = (self.start, self.separator, self.end)
        if any(
            len(token) < 2 or "\\" in token for token in (*markers, *self.also_escaped)
        ):
            raise ValueError("A control string needs two characters and no backslash")
        can_overlap = any(
            marker[0] in other[1:] for marker in markers for other in markers
        )
        if can_overlap or sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("The markers must not be able to overlap")

    def escape(self, text: str) -> str:
        token_pattern = "|".join(
            map(
                _quote_regex, (self.start, self.separator, self.end, *self.also_escaped)
            )
        )
        return f"regexp_replace(coalesce({text}, ''), {literal(rf'(?s)(?=\\|{token_pattern}).')}, {literal(r'$0\\')})"

    @staticmethod
    def unescape(text: str) -> str:
        return f"regexp_replace({text}, {literal(r'(?s)\\(.)')}, '$1')"

    def format(
        self, turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
    ) -> DataFrame:
        """Render each branch from :func:`select_best_branches` as ``formatted`` text with a ``loss_mask``.

        Each row is one ``part`` (0-based) of the branch's ``n_parts``, with up to ``turns_per_part`` whole turns.
        Concatenating the parts gives the conversation. The mask lists the ``start`` (0-based) and ``length``, in code
        points within the part, of every text from the trained role. Null roles and texts are treated as empty. Other
        columns are ignored.
        """
        part_key = [*BRANCH_KEY, "part"]
        parts_df = add_columns(
            turns_df,
            part=f"turn DIV {turns_per_part}",
            n_parts=f"(n_turns - 1) DIV {turns_per_part} + 1",
            head=f"concat({literal(self.start)}, {self.escape('role')}, {literal(self.separator)})",
            body=self.escape("text"),
        )
        rendered_df = add_columns(
            parts_df,
            written=f"concat(head, body, {literal(self.end)})",
            length="length(body)",
        )
        cumulative_length = f"sum(length(written)) OVER (PARTITION BY {comma_join(part_key)} ORDER BY turn)"
        spans_df = add_columns(
            rendered_df, start=f"{cumulative_length} - length - {len(self.end)}"
        )
        return aggregate(
            spans_df,
            [*part_key, "n_parts", "branch_score"],
            formatted="array_join(sort_array(collect_list(struct(turn, written))).written, '')",
            loss_mask=f"sort_array(collect_list(IF(role = {literal(self.trained_role)}, struct(start, length), NULL)))",
        )

    def parse(self, formatted: str = "formatted") -> str:
        """Parse a formatted conversation, or one part of it, into an array of ``role`` and ``text`` structs."""
        turns = f"filter(split({formatted}, {literal(_quote_regex(self.end))}), turn -> turn != '')"
        header, body = (
            f"split_part(turn, {literal(self.separator)}, {index})" for index in (1, 2)
        )
        role = self.unescape(f"substring({header}, {len(self.start) + 1})")
        return f"transform({turns}, turn -> named_struct('role', {role}, 'text', {self.unescape(body)}))"

    def trained_texts(
        self, formatted: str = "formatted", loss_mask: str = "loss_mask"
    ) -> str:
        """Extract the unescaped texts covered by a conversation's loss mask as an array."""
        span_text = f"substring({formatted}, int(span.start) + 1, span.length)"
        return f"transform({loss_mask}, span -> {self.unescape(span_text)})"


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into parts, ordered by :func:`turns_to_messages`."""
    return run_with_skew_split(
        turns_df,
        lambda df: template.format(select_best_branches(turns_to_messages(df))),
    )
