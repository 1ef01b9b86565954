"""Chat formatting: link tool calls to their results and serialize to canonical JSON.

Turns have `conv_id`, `turn`, `role` and `text` columns. Tool calls from the assistant and results
from the `tool` role are embedded in the text as tagged blocks:

    <tool_call>{"id": "b", "name": "sum", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

Logs record results in arrival order. A model should be trained on causal order, where each call
comes after its dependencies and each result directly follows the turn that requested it.

No step collects a whole conversation into one task, so conversations can be of any length.
"""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.joins import join_null_safe
from flagfall.llm.frames import broadcast_if_within_limits, coalesce_to_empty, staged
from flagfall.llm.json_rules import compile_schema
from flagfall.llm.tasks import add_columns
from flagfall.llm.tool_messages import ROLES, parse_turn
from flagfall.storage.scratch import drop_materialized

_MESSAGES_SCHEMA = (
    "messages array<struct<json: string, problems: array<string>, calls: array<string>,"
    " needs: array<string>, answers: string>>"
)


def link_tool_calls(turns_df: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link tool calls to their results and return one row per message.

    Each row has `conv_id`, a zero-based `position`, `role`, `json` and `problems`. `n_calls`
    counts the calls in a message, and `linked` flags a result that was matched to its call.
    `tools` maps each tool to the JSON Schema of its arguments. Validation errors are reported in
    `problems` without dropping any rows:

    - `unknown_role`, `unknown_tool`, `invalid_arguments`;
    - `malformed_tool_call` and `malformed_tool_result`, whose raw text is kept as content;
    - `dependency_cycle`, and `unmet_dependency` if no earlier turn makes the required call;
    - `unanswered_call`, `orphan_result`, and `duplicate_call_id` and `duplicate_result` for all
      but the first occurrence of an id in a conversation. Such results are not reordered.

    Null text is treated as empty, and identical rows are deduplicated. Rows with a null `conv_id`
    form one conversation. Null turn numbers sort last; ties are broken by role, then by text hash.
    Other columns are ignored, and empty input produces no rows.
    """
    schemas = {name: compile_schema(schema) for name, schema in tools.items()}
    messages_df = staged(_extract_messages(turns_df, schemas), "messages")
    links_df = staged(_join_calls_to_results(messages_df), "tool-links")
    validation_df = _validate_links(messages_df, links_df)
    keyed_df = messages_df.join(validation_df, "at", "left").select(
        F.coalesce("call.at", "at").alias("after"),
        F.coalesce("call.rank", F.lit(-1)).alias("rank"),
        "role",
        "json",
        F.size("calls").alias("n_calls"),
        F.col("call").isNotNull().alias("linked"),
        F.concat("problems", F.coalesce("link_problems", F.array())).alias("problems"),
    )
    indexed_df = _with_positions(keyed_df)
    drop_materialized(messages_df, links_df)
    return indexed_df.select(
        "conv_id", "position", "role", "json", "n_calls", "linked", "problems"
    )


def format_chats(
    turns_df: DataFrame, tools: Mapping[str, Mapping], messages_per_part: int = 1000
) -> DataFrame:
    """Aggregate the output of `link_tool_calls` into one canonical JSON string per conversation.

    The columns are `conv_id`, `part`, `n_messages`, `n_calls`, `n_linked`, `problems` and `json`.
    Conversations with more than `messages_per_part` messages are split into multiple parts.
    """
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "json", "problems"))
    )
    parts_df = (
        link_tool_calls(turns_df, tools)
        .groupBy(
            "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            F.count_if("linked").alias("n_linked"),
            sorted_messages.alias("messages"),
        )
    )
    payload = F.concat(
        F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
    )
    return parts_df.withColumns(
        {"problems": F.flatten("messages.problems"), "json": payload}
    ).drop("messages")


def _extract_messages(turns_df: DataFrame, tools: dict) -> DataFrame:
    """Parse turns into one row per message. `at` is a unique key that sorts in log order."""
    deduped_df = turns_df.select(
        "conv_id",
        "turn",
        "role",
        F.make_valid_utf8(coalesce_to_empty("text")).alias("text"),
    ).distinct()
    parsed_df = add_columns(
        deduped_df, ["text", "role"], partial(_parse_turns, tools), _MESSAGES_SCHEMA
    )
    message_key = F.struct(
        "conv_id",
        F.col("turn").isNull().alias("lacks_turn"),
        "turn",
        F.array_position(F.lit(list(ROLES)), F.col("role")).alias("role_rank"),
        "turn_hash",
        "piece",
    )
    return (
        parsed_df.withColumn("turn_hash", F.xxhash64("role", "text"))
        .select("*", F.posexplode("messages").alias("piece", "message"))
        .select(message_key.alias("at"), "role", "message.*")
    )


def _parse_turns(tools: dict, texts: pa.Array, roles: pa.Array) -> list[list]:
    return [
        [parse_turn(*turn, tools) for turn in zip(roles.to_pylist(), texts.to_pylist())]
    ]


def _with_call_identifier(df: DataFrame) -> DataFrame:
    return df.withColumn("identifier", F.struct("at.conv_id", "call_id")).drop(
        "call_id"
    )


def _extract_tool_calls(df: DataFrame) -> DataFrame:
    return _with_call_identifier(
        df.select("at", F.posexplode("calls").alias("rank", "call_id"))
    )


def _extract_tool_results(df: DataFrame) -> DataFrame:
    results_df = df.select("at", F.col("answers").alias("call_id"))
    return _with_call_identifier(results_df.filter(F.col("call_id").isNotNull()))


def _join_calls_to_results(df: DataFrame) -> DataFrame:
    """Full outer join the first `call` and the first `result` of each `identifier`, one to one."""
    calls_df = (
        _extract_tool_calls(df)
        .groupBy("identifier")
        .agg(F.min(F.struct("at", "rank")).alias("call"))
    )
    results_df = (
        _extract_tool_results(df).groupBy("identifier").agg(F.min("at").alias("result"))
    )
    return calls_df.join(results_df.hint("shuffle_hash"), "identifier", "full")


def _validate_links(messages_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return `link_problems` and any answered `call` for each message that references a call id."""
    dependencies_df = _with_call_identifier(
        messages_df.select("at", F.explode("needs").alias("call_id"))
    )
    references_df = (
        _extract_tool_calls(messages_df)
        .withColumn("use", F.lit("call"))
        .unionByName(
            _extract_tool_results(messages_df).withColumn("use", F.lit("result")), True
        )
        .unionByName(dependencies_df.withColumn("use", F.lit("need")), True)
    )
    message_key = F.col("at")
    call = F.col("call")
    result = F.col("result")

    def matches_ref(ref_type: str, condition: Column) -> Column:
        return (F.col("use") == ref_type) & condition

    error_code = (
        F.when(matches_ref("call", F.struct("at", "rank") != call), "duplicate_call_id")
        .when(matches_ref("call", result.isNull()), "unanswered_call")
        .when(matches_ref("result", call.isNull()), "orphan_result")
        .when(matches_ref("result", message_key != result), "duplicate_result")
        .when(
            matches_ref("need", call.isNull() | (call["at"] > message_key)),
            "unmet_dependency",
        )
    )
    error_message = F.concat(error_code, F.lit(": "), "identifier.call_id")
    return (
        references_df.join(links_df, "identifier", "left")
        .groupBy("at")
        .agg(
            F.sort_array(F.collect_list(error_message)).alias("link_problems"),
            F.min(F.when(matches_ref("result", error_code.isNull()), call)).alias(
                "call"
            ),
        )
    )


def _with_positions(df: DataFrame) -> DataFrame:
    """Add `conv_id` and each message's `position` using a single distributed sort."""
    sorted_df = staged(
        df.sort("after", "rank")
        .withColumns(
            {"slice": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
        .withColumn("conv_id", F.col("after.conv_id"))
        .drop("after", "rank"),
        "ordered-messages",
    )
    partitions_df = sorted_df.groupBy("conv_id", "slice").agg(
        F.count("*").alias("size"), F.min("row").alias("first_row")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("slice")
    ) - F.col("size")
    offsets_df = partitions_df.select(
        "conv_id", "slice", (n_preceding - F.col("first_row")).alias("shift")
    )
    offsets_df = broadcast_if_within_limits(staged(offsets_df, "position-shifts"))
    joined_df = join_null_safe(sorted_df, offsets_df, ["conv_id", "slice"], "inner")
    return joined_df.withColumn("position", F.col("row") + F.col("shift"))
