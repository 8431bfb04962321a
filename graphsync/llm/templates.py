"""Chat template compiler: parses source into an AST, folds constants, and compiles the AST to Python closures.

Supports the subset of Jinja used by chat templates::

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for name in ... %} {% endfor %}       with loop.index, index0, first, last and length
    {% generation %} {% endgeneration %}     marks the text that the model is trained to generate

A dash inside a tag delimiter strips the adjacent whitespace. Expressions support strings, integers,
lists, ``a.b``, ``a[b]``, ``+ - % ~``, comparisons, ``in``, ``and or not``, ``a if b else c`` and filters.
Templates are sandboxed by design: dot access is only a key lookup, there are no function calls, and source
is never passed to ``eval``. Undefined names and missing keys evaluate to none, which renders as an empty string.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from graphsync.llm.template_syntax import Node, TemplateError, constant, parse


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(holder: Any, key: Any) -> Any:
    if isinstance(holder, dict):
        return holder.get(key)
    if isinstance(holder, ListSlice) and isinstance(key, int):
        return holder.at(key)
    is_valid_index = (
        isinstance(holder, (list, str))
        and isinstance(key, int)
        and -len(holder) <= key < len(holder)
    )
    return holder[key] if is_valid_index else None


# All operators and filters available to templates, except the short-circuiting operators.
OPERATIONS: dict[str, Callable[..., Any]] = {
    "item": _get_item,
    "list": lambda *items: list(items),
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, holder: item in holder,
    "|length": lambda value: _get_offset_and_total(value)[1],
    "|trim": lambda value: _to_text(value).strip(),
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
}


@dataclass
class RenderOutput:
    """Rendered text and the (start, stop) code point offsets of its generation blocks."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0
    generating: bool = False

    @property
    def text(self) -> str:
        return "".join(self.pieces)


class ListSlice(list):
    """A contiguous slice of a list, plus ``pinned`` items keyed by index. Indexes and totals refer to the full list."""

    def __init__(
        self,
        items: list,
        offset: int,
        total: int,
        pinned: Mapping[int, Any] | None = None,
    ):
        super().__init__(items)
        self.offset = offset
        self.total = total
        self.pinned = pinned or {}

    def at(self, index: int) -> Any:
        """Return the item at ``index`` in the full list, or None if the index is out of range."""
        if not -self.total <= index < self.total:
            return None
        position = index % self.total
        if 0 <= position - self.offset < len(self):
            return self[position - self.offset]
        if position not in self.pinned:
            raise TemplateError(f"the excerpt lacks item {index}")
        return self.pinned[position]


Closure = Callable[[dict[str, Any], RenderOutput], Any]


class Template:
    """A compiled template. ``constants`` holds the variables known at compile time, such as special tokens.

    A template is ``divisible`` if it iterates over ``messages`` in exactly one top-level loop and otherwise only
    reads its length or constant indexes (listed in ``pinned``). Slices of a conversation that include the pinned
    messages can then be rendered independently, and their concatenated outputs match a full render.
    """

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None):
        tree, constants = parse(source), dict(constants or {})
        assigned_names = {
            node.value for node in _walk(tree) if node.kind in ("set", "for")
        } | {"loop", "messages"}
        self.defaults = {
            name: constants.pop(name) for name in assigned_names & set(constants)
        }
        self.tree = fold_constants(tree, constants)

        messages_node = Node("name", "messages")
        statements = self.tree.children
        loop_indexes = [
            i
            for i, node in enumerate(statements)
            if node.kind == "for" and node.children[0] == messages_node
        ]
        nodes = list(_walk(self.tree))
        reads = [
            node
            for node in nodes
            if node.kind == "apply" and node.children[:1] == (messages_node,)
        ]
        keys = [
            key.value
            for node in reads
            if node.value == "item" and (key := node.children[1]).kind == "constant"
        ]
        n_static_reads = len(keys) + sum(node.value == "|length" for node in reads)
        is_reassigned = any(
            node.kind in ("set", "for") and node.value == "messages" for node in nodes
        )
        self.divisible = (
            len(loop_indexes) == 1
            and nodes.count(messages_node) == 1 + n_static_reads
            and not is_reassigned
        )
        self.pinned = sorted({int(key) for key in keys if isinstance(key, int)})
        self._loop = loop_indexes[0] if self.divisible else 0
        self._steps = [compile_node(node) for node in statements]

    def render(self, messages: list[dict[str, Any]], **variables: Any) -> RenderOutput:
        """Render a full conversation or a ``ListSlice`` of one."""
        offset, total = _get_offset_and_total(messages)
        if len(messages) < total and not self.divisible:
            raise TemplateError("this template needs whole conversations")
        scope = {**self.defaults, **variables, "messages": messages}
        output = RenderOutput()
        try:
            for i, step in enumerate(self._steps):
                discard_output = (
                    i < self._loop
                    and offset > 0
                    or i > self._loop
                    and offset + len(messages) < total
                )
                step(scope, RenderOutput() if discard_output else output)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(str(error)) from error
        return output


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate constant expressions, eliminate dead branches, and merge adjacent text nodes."""
    if node.kind == "name" and node.value in constants:
        return constant(constants[node.value])
    if node.kind == "apply" and node.value not in OPERATIONS:
        raise TemplateError(f"unknown filter {node.value}")
    children = [fold_constants(child, constants) for child in node.children]
    is_constant = [child.kind == "constant" for child in children]
    if node.kind == "apply" and all(is_constant):
        try:
            return constant(
                OPERATIONS[node.value](*(child.value for child in children))
            )
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(str(error)) from error
    if node.kind == "if" and is_constant[0]:
        return children[1] if children[0].value else children[2]
    if node.kind in ("and", "or") and is_constant[0]:
        return (
            children[1]
            if bool(children[0].value) == (node.kind == "and")
            else children[0]
        )
    if node.kind == "sequence":
        children = _merge_texts(children)
    return Node(node.kind, node.value, tuple(children))


def compile_node(node: Node) -> Closure:
    """Compile a node into a closure that evaluates the expression or executes the statement in a given scope."""
    value = node.value
    children = [compile_node(child) for child in node.children]
    match node.kind, children:
        case "constant", []:
            return lambda scope, out: value
        case "name", []:
            return lambda scope, out: scope.get(value)
        case "apply", _:
            operation = OPERATIONS[value]
            return lambda scope, out: operation(
                *[child(scope, out) for child in children]
            )
        case "and", [left, right]:
            return lambda scope, out: left(scope, out) and right(scope, out)
        case "or", [left, right]:
            return lambda scope, out: left(scope, out) or right(scope, out)
        case "if", [condition, then_branch, else_branch]:
            return lambda scope, out: (
                then_branch(scope, out)
                if condition(scope, out)
                else else_branch(scope, out)
            )
        case "sequence", _:
            return lambda scope, out: [child(scope, out) for child in children]
        case "set", [expr]:
            return lambda scope, out: scope.update({value: expr(scope, out)})
        case "print", [expr]:
            return _compile_print(expr)
        case "for", [expr, body]:
            return _loop(value, expr, body)
        case "generation", [body]:
            return _compile_generation_block(body)
    raise TemplateError(f"cannot compile {node.kind}")


def _compile_print(expr: Closure) -> Closure:
    def write(scope: dict[str, Any], out: RenderOutput) -> None:
        out.pieces.append(text := _to_text(expr(scope, out)))
        out.length += len(text)

    return write


def _loop(loop_var: str, iterable_expr: Closure, body: Closure) -> Closure:
    def run_loop(scope: dict[str, Any], out: RenderOutput) -> None:
        items = iterable_expr(scope, out) or []
        offset, total = _get_offset_and_total(items)
        for i, item in enumerate(items, offset):
            loop = {
                "index": i + 1,
                "index0": i,
                "first": i == 0,
                "last": i == total - 1,
                "length": total,
            }
            body({**scope, loop_var: item, "loop": loop}, out)

    return run_loop


def _compile_generation_block(body: Closure) -> Closure:
    def record_span(scope: dict[str, Any], out: RenderOutput) -> None:
        start, is_nested, out.generating = out.length, out.generating, True
        body(scope, out)
        out.generating = is_nested
        if not is_nested:
            out.spans.append((start, out.length))

    return record_span


def _merge_texts(statements: list[Node]) -> list[Node]:
    def is_text(node: Node) -> bool:
        return node.kind == "print" and node.children[0].kind == "constant"

    merged: list[Node] = []
    for node in (
        inner
        for outer in statements
        for inner in (outer.children if outer.kind == "sequence" else [outer])
    ):
        if merged and is_text(merged[-1]) and is_text(node):
            text = _to_text(merged.pop().children[0].value) + _to_text(
                node.children[0].value
            )
            merged.append(Node("print", None, (constant(text),)))
        else:
            merged.append(node)
    return merged


def _get_offset_and_total(items: list) -> tuple[int, int]:
    return (
        (items.offset, items.total) if isinstance(items, ListSlice) else (0, len(items))
    )


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)
