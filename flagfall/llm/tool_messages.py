"""Parse the tool calls and tool results of a single chat turn."""

import heapq
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import regex

from flagfall.llm.json_rules import canonical, parse_json, iter_violations

ROLES = ("system", "user", "assistant", "tool")
_TEXT_BEFORE_TAG_RE = regex.compile(r'(?:[^"<]++|"(?:[^"\\]++|\\.)*+")*+')


def parse_turn(
    role: str | None, text: str | None, tools: Mapping[str, Mapping]
) -> list[dict]:
    """Parse a turn into a single message, or one message per result for a tool turn.

    Each message has its canonical `json`, its validation `problems`, `calls` (ids of its tool
    calls in execution order), `needs` (ids of calls in other turns that it depends on) and
    `answers` (id of the call that it responds to).
    """
    text = text or ""
    if role == "assistant":
        return [_parse_assistant_message(text, tools)]
    if role == "tool":
        content, results, errors = _extract_tagged_blocks(
            text, "tool_result", _parse_tool_result
        )
        messages = [
            _build_message({"role": role, **result}, answers=result["tool_call_id"])
            for result in results
        ]
        if content or not results:
            errors = errors or ["orphan_result"]
            messages.append(_build_message({"role": role, "content": content}, errors))
        return messages
    return [
        _build_message(
            {"role": role, "content": text}, [] if role in ROLES else ["unknown_role"]
        )
    ]


def _build_message(
    body: dict, errors=(), call_ids=(), external_deps=(), answers=None
) -> dict:
    metadata = {
        "problems": list(errors),
        "calls": list(call_ids),
        "needs": list(external_deps),
    }
    # Exclude the message envelope from the nesting depth of a parsed value.
    return {"json": canonical(body, depth=-3), "answers": answers, **metadata}


def _parse_assistant_message(text: str, tools: Mapping[str, Mapping]) -> dict:
    content, calls, errors = _extract_tagged_blocks(text, "tool_call", _parse_tool_call)
    body = {"role": "assistant", "content": content}
    if not calls:
        return _build_message(body, errors)
    ordered, blocked = _topological_sort_calls(calls)
    errors += [f"dependency_cycle: {call['id']}" for call in blocked]
    for call in calls:
        if call["name"] not in tools:
            errors.append(f"unknown_tool: {call['id']}")
        else:
            violations = iter_violations(call["arguments"], tools[call["name"]])
            errors += [
                f"invalid_arguments: {call['id']} {violation}"
                for violation in violations
            ]
    call_ids = [call["id"] for call in ordered + blocked]
    external_deps = {dep for call in calls for dep in call.get("depends_on", [])} - {
        *call_ids
    }
    return _build_message(
        body | {"tool_calls": ordered + blocked},
        errors,
        call_ids,
        sorted(external_deps),
    )


def _topological_sort_calls(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return calls in dependency order (ties keep input order), and calls blocked by a cycle."""
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    graph = TopologicalSorter()
    for index, call in enumerate(calls):
        graph.add(
            index,
            *(
                index_by_id[dep]
                for dep in call.get("depends_on", [])
                if dep in index_by_id
            ),
        )
    with suppress(CycleError):
        graph.prepare()
    ready = sorted(graph.get_ready())
    pending = dict(enumerate(calls))
    ordered = []
    while ready:
        index = heapq.heappop(ready)
        ordered.append(pending.pop(index))
        graph.done(index)
        for ready_index in graph.get_ready():
            heapq.heappush(ready, ready_index)
    return ordered, list(pending.values())


def _extract_tagged_blocks(
    text: str, tag: str, parser
) -> tuple[str, list[dict], list[str]]:
    """Extract well-formed `tag` blocks and return the remaining text, parsed values and errors."""
    remaining, values = [], []
    for prefix, block in _split_tagged_blocks(text, f"<{tag}>", f"</{tag}>"):
        remaining.append(prefix)
        if block is not None:
            try:
                values.append(parser(parse_json(block)))
            except ValueError:
                remaining.append(f"<{tag}>{block}</{tag}>")
    remaining = "".join(remaining)
    errors = [f"malformed_{tag}"] if f"<{tag}>" in remaining else []
    return remaining.strip() if values else remaining, values, errors


def _split_tagged_blocks(
    text: str, open_tag: str, close_tag: str
) -> Iterator[tuple[str, str | None]]:
    offset = 0
    while (start := text.find(open_tag, offset)) >= 0:
        if (end := _find_block_end(text, start + len(open_tag), close_tag)) < 0:
            break
        yield text[offset:start], text[start + len(open_tag) : end]
        offset = end + len(close_tag)
    yield text[offset:], None


def _find_block_end(text: str, start: int, close_tag: str) -> int:
    """Return the index of the first closing tag that is not inside well-formed JSON, or -1."""
    first_close = text.find(close_tag, start)
    first_unquoted = _TEXT_BEFORE_TAG_RE.match(text, start).end()
    if first_close < first_unquoted and text.startswith(close_tag, first_unquoted):
        with suppress(ValueError):
            parse_json(text[start:first_unquoted])
            return first_unquoted
    return first_close


def _parse_tool_call(value) -> dict:
    match value:
        case {"id": str(call_id), "name": str(name)}:
            arguments = value.get("arguments", {})
            deps = value.get("depends_on", [])
            if isinstance(deps, list) and all(isinstance(dep, str) for dep in deps):
                # Many chat logs store the arguments as a JSON-encoded string.
                arguments = (
                    parse_json(arguments) if isinstance(arguments, str) else arguments
                )
                call = {"id": call_id, "name": name, "arguments": arguments}
                return call | ({"depends_on": sorted({*deps})} if deps else {})
    raise ValueError("not a tool call")


def _parse_tool_result(value) -> dict:
    match value:
        case {"id": str(call_id)}:
            return {"tool_call_id": call_id, "content": value.get("content")}
    raise ValueError("not a tool result")
