r"""Format conversations as training text with a loss mask, and parse them back into turns.

A turn is ``### <role>:``, a newline, its text, ``</turn>`` and a newline. In texts and roles a backslash is escaped
as ``\b``, ``###`` as ``\h`` and ``</turn>`` as ``\e``; in roles a newline is also escaped as ``\n``. This prevents
messages from injecting turn delimiters and makes the encoding lossless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.reply_trees import select_best_branches

_BEFORE_ROLE, _AFTER_ROLE, _AFTER_TEXT = "### ", ":\n", "</turn>\n"
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {"\n": r"\n"}


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each branch returned by ``select_best_branches`` as one conversation.

    Output columns are ``tree_id``, ``branch``, ``branch_score``, ``formatted`` and ``loss_spans``: the zero-based
    ``start`` and ``length``, in code points, of each text from ``loss_roles``. Empty texts are kept with zero-length
    spans, and long texts are not truncated. See ``select_best_branches`` for null, tie and duplicate handling.
    """
    header = F.concat(
        F.lit(_BEFORE_ROLE), _escape(F.col("role"), _ROLE_ESCAPES), F.lit(_AFTER_ROLE)
    )
    body = _escape(F.col("text"), _TEXT_ESCAPES)
    turns = select_best_branches(messages, branches).withColumns(
        {"header": header, "body": body}
    )
    rendered = F.concat("header", "body", F.lit(_AFTER_TEXT)).alias("rendered")
    end = F.sum(F.length(rendered)).over(
        Window.partitionBy("tree_id", "branch").orderBy("turn")
    ) - len(_AFTER_TEXT)
    span = F.struct(
        (end - F.length("body")).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    return (
        turns.withColumn("span", F.when(F.col("role").isin(*loss_roles), span))
        .groupBy("tree_id", "branch", "branch_score")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("turn", rendered)))["rendered"], ""
            ).alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(_BEFORE_ROLE) + 1)), _AFTER_ROLE, 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        text = _unescape(parts[1], _TEXT_ESCAPES)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _AFTER_TEXT), ""), parse_turn)


def learned_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of all ``loss_spans``, concatenated in order without a separator."""
    span_texts = F.transform(
        loss_spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
    )
    return _unescape(F.array_join(span_texts, ""), _TEXT_ESCAPES)


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(text, {escaped: raw for raw, escaped in reversed(escapes.items())})
