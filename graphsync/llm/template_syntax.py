"""Parse chat templates into an abstract syntax tree (AST). See ``templates`` for the supported syntax."""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from typing import Any

STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
TAG = re.compile(
    rf"\{{#.*?#\}}|\{{\{{(?:{STRING}|[^'\"])*?\}}\}}|\{{%(?:{STRING}|[^'\"])*?%\}}",
    re.DOTALL,
)
TOKEN = re.compile(rf"{STRING}|not\s+in\b|\w+|[=!<>]=|\S", re.DOTALL)
ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
LITERALS = {"true": True, "false": False, "none": None}
# Operator precedence; higher values bind more tightly.
PRECEDENCE = {"or": 1, "and": 2, "not": 3, "+": 5, "-": 5, "~": 6, "%": 7}
PRECEDENCE |= dict.fromkeys(("==", "!=", "<", "<=", ">", ">=", "in", "not in"), 4)


class TemplateError(ValueError):
    """Raised when a template is malformed or cannot be evaluated."""


@dataclass(frozen=True)
class Node:
    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


def constant(value: Any) -> Node:
    return Node("constant", value)


def parse(source: str) -> Node:
    """Parse a template into an AST rooted at a sequence node."""
    return _Parser(source).sequence(until=("",))[0]


class _Parser:
    """Recursive descent parser for tags, using precedence climbing for the expressions inside them."""

    def __init__(self, source: str):
        texts = TAG.split(source)
        tags = TAG.findall(source)
        if any(delimiter in text for text in texts for delimiter in ("{{", "{%", "{#")):
            raise TemplateError("a tag is not closed")
        for i, tag in enumerate(tags):
            texts[i] = texts[i].rstrip() if tag[2] == "-" else texts[i]
            texts[i + 1] = texts[i + 1].lstrip() if tag[-3] == "-" else texts[i + 1]
        # An empty tag is the end-of-input sentinel.
        self.rest = deque(zip(texts, [*tags, ""]))
        self.tokens: deque[str] = deque()

    def sequence(self, until: tuple[str, ...]) -> tuple[Node, str]:
        """Parse statements up to a closing keyword in ``until``, and return the sequence node and that keyword."""
        statements = []
        while True:
            self.expect("")
            text, tag = self.rest.popleft()
            statements += [Node("print", None, (constant(text),))] if text else []
            if tag.startswith("{#"):
                continue
            self.tokens = deque(
                TOKEN.findall(tag[2:-2].removeprefix("-").removesuffix("-"))
            )
            if tag.startswith("{{"):
                statements.append(Node("print", None, (self.expression(),)))
            elif (keyword := tag and self.name()) in until:
                return Node("sequence", None, tuple(statements)), keyword
            else:
                statements.append(self.statement(keyword))

    def statement(self, keyword: str) -> Node:
        if keyword == "if":
            condition, (then_branch, end_keyword) = self.expression(), self.sequence(
                ("elif", "else", "endif")
            )
            if end_keyword == "elif":
                return Node("if", None, (condition, then_branch, self.statement("if")))
            else_branch = (
                self.sequence(("endif",))[0]
                if end_keyword == "else"
                else Node("sequence")
            )
            return Node("if", None, (condition, then_branch, else_branch))
        if keyword == "for":
            name = self.name()
            _ = self.expect("in")
            expr = self.operation()
            return Node("for", name, (expr, self.sequence(("endfor",))[0]))
        if keyword == "set":
            name = self.name()
            _ = self.expect("=")
            expr = self.expression()
            return Node("set", name, (expr,))
        if keyword == "generation":
            return Node("generation", None, (self.sequence(("endgeneration",))[0],))
        raise TemplateError(f"unexpected {keyword or 'end of the template'}")

    def expression(self) -> Node:
        value = self.operation()
        if not self.skip("if"):
            return value
        return Node(
            "if",
            None,
            (
                self.operation(),
                value,
                self.expression() if self.skip("else") else constant(None),
            ),
        )

    def operation(self, parent_precedence: int = 0) -> Node:
        left = (
            Node("apply", "not", (self.operation(PRECEDENCE["not"]),))
            if self.skip("not")
            else self.operand()
        )
        while (
            self.tokens
            and (op := " ".join(self.tokens[0].split())) != "not"
            and PRECEDENCE.get(op, 0) > parent_precedence
        ):
            self.take()
            operands = left, self.operation(PRECEDENCE[op])
            if op == "not in":
                left = Node("apply", "not", (Node("apply", "in", operands),))
            else:
                left = (
                    Node(op, None, operands)
                    if op in ("and", "or")
                    else Node("apply", op, operands)
                )
        return left

    def operand(self) -> Node:
        value = self.atom()
        while True:
            if self.skip("."):
                value = Node("apply", "item", (value, constant(self.name())))
            elif self.skip("["):
                value = Node("apply", "item", (value, self.expression()))
                _ = self.expect("]")
            elif self.skip("|"):
                value = Node("apply", f"|{self.name()}", (value,))
            else:
                return value

    def atom(self) -> Node:
        token = self.take()
        if token == "(":
            value, _ = self.expression(), self.expect(")")
            return value
        if token == "[":
            items = []
            while not self.skip("]"):
                if items:
                    self.expect(",")
                items.append(self.expression())
            return Node("apply", "list", tuple(items))
        if token == "-":
            return Node("apply", "-", (constant(0), self.operand()))
        if re.fullmatch(STRING, token, re.DOTALL):
            return constant(
                re.sub(
                    r"\\(.)",
                    lambda escape: ESCAPES.get(escape[1], escape[1]),
                    token[1:-1],
                )
            )
        if token.isdecimal():
            return constant(int(token))
        if token.isidentifier():
            return (
                constant(LITERALS[token.lower()])
                if token.lower() in LITERALS
                else Node("name", token)
            )
        raise TemplateError(f"expected a value, not {token!r}")

    def name(self) -> str:
        if not (token := self.take()).isidentifier():
            raise TemplateError(f"expected a name, not {token!r}")
        return token

    def take(self) -> str:
        return self.tokens.popleft() if self.tokens else ""

    def skip(self, token: str) -> bool:
        return bool(self.tokens) and self.tokens[0] == token and bool(self.take())

    def expect(self, token: str) -> None:
        if (actual := self.take()) != token:
            raise TemplateError(
                f"expected {token or 'the end of the tag'}, not {actual!r}"
            )
