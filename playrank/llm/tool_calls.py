"""Convert raw chat logs with tool calls into validated, canonically ordered JSON messages.

Logs store results in arrival order and arguments as raw model output. Training needs each result directly after its
call, calls after their dependencies, and a canonical serialisation of the arguments.

Only built-in Spark functions are used. Rows are joined on conversation and call id, and only the calls of a single
message are ever collected into one row, so conversations can be arbitrarily long.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from playrank.llm.corpus import let, stored
from playrank.llm.json_schema import collect_errors, parse_json, find_violations
from playrank.operators.skew import adaptive_skew_join

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TOOL_ROLE = "tool"
CALL_KEY = ["conv_id", "id"]


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Link, order, validate and serialise ``messages``. ``tool_schemas`` maps tool names to argument JSON Schemas.

    A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls`` (see ``CALLS_TYPE``;
    ``depends_on`` is optional) or, for the "tool" role, the ``tool_call_id`` it responds to. Returns the sort keys
    ``conv_id``, ``turn``, ``tie`` and ``step``, plus ``role``, the message's ``json`` and its sorted validation errors
    in ``faults``. A result inherits the turn of its call, and its step is that call's position in dependency order.
    The JSON has sorted keys, no extra whitespace, no trailing zeros in decimal fractions and no null fields outside
    the arguments.

    Invalid messages are flagged, never dropped. If several calls or results share an id, the first is linked. Identical
    rows are deduplicated, and different messages in the same turn are ordered by the ``tie`` hash. Rows with a null
    ``conv_id`` form one conversation, and null turns sort first. Text is preserved as is, whether null, empty or
    arbitrarily long. Empty input returns no rows. Other columns are ignored.
    """
    prepared = stored(_prepare_messages(messages))
    is_result = col("role").eqNullSafe(TOOL_ROLE)
    results = prepared.where(is_result).withColumnRenamed("tool_call_id", "id")
    calls = prepared.select(
        "conv_id", "message", posexplode("calls").alias("place", "call")
    )
    calls = calls.select(
        "conv_id",
        "message",
        "call.*",
        struct("message", "place", "call.name").alias("this_call"),
    )

    first_calls = (
        calls.dropna(subset="id")
        .groupBy(*CALL_KEY)
        .agg(F.min("this_call").alias("first_call"))
    )
    first_results = results.groupBy(*CALL_KEY).agg(
        F.min("message").alias("first_result")
    )
    links = stored(_hash_join(first_calls, first_results))

    non_tool_messages = adaptive_skew_join(
        prepared.where(~is_result),
        _validate_calls(calls, links, tool_schemas),
        ["conv_id", "message"],
        "left",
    )
    return _format_non_tool_messages(non_tool_messages).unionByName(
        _format_tool_results(_hash_join(results, links))
    )


def _hash_join(df: DataFrame, call_lookup: DataFrame) -> DataFrame:
    """Left shuffle hash join to ``call_lookup``. It has one row per call id, so the build side is not skewed."""
    return adaptive_skew_join(df, call_lookup.hint("shuffle_hash"), CALL_KEY, "left")


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, add the ``message`` key and sort their ``calls`` in dependency order."""
    calls = lit(None)
    tool_call_id = (
        col("tool_call_id") if "tool_call_id" in messages.columns else lit(None)
    )
    if "tool_calls" in messages.columns:
        input_fields = messages.schema["tool_calls"].dataType.elementType.names
        fields = ("id", "name", "arguments", "depends_on")
        calls = transform(
            "tool_calls",
            lambda call: struct(
                *(call[name] if name in input_fields else lit(None) for name in fields)
            ),
        )
    calls = (
        when(~col("role").eqNullSafe(TOOL_ROLE), calls).cast(CALLS_TYPE).alias("calls")
    )
    df = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        calls,
        tool_call_id.cast("string").alias("tool_call_id"),
    )
    message_key = struct("turn", xxhash64(to_json(struct("*"))).alias("tie"))
    return df.distinct().withColumns(
        {"message": message_key, "calls": _sort_topologically(col("calls"))}
    )


def _sort_topologically(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm. Each round appends the unblocked calls in their input order.

    Dependencies on earlier turns count as satisfied. Calls that stay blocked come last and are flagged ``cyclic``.
    """
    flagged_calls = transform(calls, lambda call: call.withField("cyclic", lit(False)))

    def make_state(
        sorted_calls: Column, pending_calls: Column, made_progress: Column
    ) -> Column:
        return struct(
            sorted_calls.alias("placed"),
            pending_calls.alias("waiting"),
            made_progress.alias("moved"),
        )

    def append_ready_calls(acc: Column, _: Column) -> Column:
        def split_pending(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], pending_ids).eqNullSafe(True)

            ready = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
            return make_state(
                concat(acc["placed"], ready),
                F.filter(acc["waiting"], is_blocked),
                size(ready) > 0,
            )

        return when(acc["moved"], let(acc["waiting"]["id"], split_pending)).otherwise(
            acc
        )

    def append_cyclic_calls(acc: Column) -> Column:
        return concat(
            acc["placed"],
            transform(acc["waiting"], lambda call: call.withField("cyclic", lit(True))),
        )

    return aggregate(
        calls,
        make_state(F.slice(flagged_calls, 1, 0), flagged_calls, lit(True)),
        append_ready_calls,
        append_cyclic_calls,
    )


def _validate_calls(
    calls: DataFrame, links: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Collect the validation errors of each message's calls into ``faults``, each prefixed with its call id."""

    def validate_arguments(arguments: Column) -> Column:
        errors_by_tool = (
            when(col("name") == name, find_violations(arguments, schema))
            for name, schema in tool_schemas.items()
        )
        parse_errors = collect_errors({"malformed arguments": arguments.isNull()})
        return concat(
            coalesce(*errors_by_tool, F.array(lit("unknown tool"))), parse_errors
        )

    link_checks = {
        "no id": col("id").isNull(),
        "id used before": col("this_call") != col("first_call"),
        "no result": col("first_result").isNull(),
        "dependency cycle": col("cyclic"),
    }
    errors = concat(
        collect_errors(link_checks),
        let(parse_json(col("arguments")), validate_arguments),
    )
    call_errors = _hash_join(calls, links).select(
        "conv_id", "message", col("id").alias("caller"), errors.alias("faults")
    )

    dependencies = calls.select(
        "conv_id",
        "message",
        col("id").alias("caller"),
        explode("depends_on").alias("id"),
    )
    dependency_checks = {
        "unknown dependency": col("first_call").isNull(),
        "dependency is called later": col("first_call.message") > col("message"),
    }
    dependency_errors = _hash_join(dependencies, links).select(
        "conv_id",
        "message",
        "caller",
        collect_errors(dependency_checks).alias("faults"),
    )
    all_errors = call_errors.unionByName(dependency_errors).withColumn(
        "fault", explode("faults")
    )
    return all_errors.groupBy("conv_id", "message").agg(
        collect_set(concat_ws(": ", "caller", "fault")).alias("faults")
    )


def _format_non_tool_messages(df: DataFrame) -> DataFrame:
    def canonicalize_call(call: Column) -> Column:
        """Return the call in canonical form. Arguments that are not valid JSON are kept as a JSON string."""
        arguments = coalesce(
            parse_json(call["arguments"]), call["arguments"].cast("variant")
        )
        dependencies = _null_if_empty(sort_array(array_distinct(call["depends_on"])))
        return _sorted_struct(
            id=call["id"],
            name=call["name"],
            arguments=arguments,
            depends_on=dependencies,
        )

    extra_fields = {
        "tool_calls": transform(_null_if_empty(col("calls")), canonicalize_call)
    }
    return _format_messages(
        df, col("message"), lit(0), extra_fields, coalesce("faults", F.array())
    )


def _format_tool_results(df: DataFrame) -> DataFrame:
    call = col("first_call")
    is_linked = col("first_result").eqNullSafe(col("message"))
    checks = {
        "no call": call.isNull(),
        "answered before": call.isNotNull() & ~is_linked,
        "earlier than its call": col("message.turn") < call["message"]["turn"],
    }
    errors = transform(
        collect_errors(checks), lambda error: concat_ws(": ", "id", error)
    )
    sort_key = when(is_linked, call["message"]).otherwise(col("message"))
    step = when(is_linked, call["place"] + 1).otherwise(0)
    return _format_messages(
        df, sort_key, step, {"name": call["name"], "tool_call_id": col("id")}, errors
    )


def _format_messages(
    df: DataFrame,
    sort_key: Column,
    step: Column,
    extra_fields: Mapping[str, Column],
    errors: Column,
) -> DataFrame:
    message = _sorted_struct(role=col("role"), content=col("text"), **extra_fields)
    return df.select(
        "conv_id",
        sort_key["turn"].alias("turn"),
        sort_key["tie"].alias("tie"),
        step.alias("step"),
        "role",
        to_json(message, {"ignoreNullFields": "true"}).alias("json"),
        sort_array(errors).alias("faults"),
    )


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _null_if_empty(array: Column) -> Column:
    return when(array_size(array) > 0, array)
