"""Parser and constant folding for the chat template language.

The language is a small subset of Jinja::

    {{ expression }}
    {% for message in messages %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}
    {# a comment #}

A dash inside a tag, as in ``{%-``, strips whitespace on that side. Expressions support strings,
integers, ``true``, ``false``, variables, and the operators and filters listed here. There are no
calls, indexing or attribute access: a dotted name is a single identifier. A template therefore
cannot access Python objects, and runs in time proportional to template size times input size.
"""

from __future__ import annotations

import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

Value = str | int | bool


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: Value


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Operation:
    function: Callable[..., Value]
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Branch:
    condition: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class Loop:
    item: str
    body: Body


@dataclass(frozen=True)
class Generation:
    body: Body


Expression = Constant | Variable | Operation
Node = Expression | Branch | Loop | Generation
Body = tuple[Node, ...]

# Each operator's precedence and implementation. % uses divmod() to prevent string formatting.
OPERATORS = {
    "or": (1, lambda left, right: left or right),
    "and": (2, lambda left, right: left and right),
    "==": (4, operator.eq),
    "!=": (4, operator.ne),
    "<": (4, operator.lt),
    ">": (4, operator.gt),
    "in": (4, lambda left, right: left in right),
    "+": (5, operator.add),
    "-": (5, operator.sub),
    "~": (6, lambda left, right: f"{left}{right}"),
    "%": (7, lambda left, right: divmod(left, right)[1]),
}
NOT_PRECEDENCE = 3
FILTERS = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}

_STRING_LITERAL_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_TAG_CONTENT_PATTERN = rf"""(?:{_STRING_LITERAL_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_TAG_CONTENT_PATTERN}\}}\}}|\{{%{_TAG_CONTENT_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_LITERAL_PATTERN}|[\w.]+|[=!]=|\S", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t"}


def parse(source: str) -> Body:
    """Parse a template into a syntax tree."""
    return _parse_body(_pieces(source))[0]


def fold_constants(body: Body, constants: Mapping[str, Value]) -> Body:
    """Substitute ``constants``, evaluate constant expressions and merge adjacent literals."""
    folded: list[Node] = []
    for node in (
        folded_node for node in body for folded_node in _fold_node(node, constants)
    ):
        if not isinstance(node, Constant):
            folded.append(node)
        elif folded and isinstance(folded[-1], Constant):
            folded[-1] = Constant(f"{folded[-1].value}{node.value}")
        elif node.value != "":
            folded.append(Constant(str(node.value)))
    return tuple(folded)


def _fold_node(node: Node, constants: Mapping[str, Value]) -> Body:
    match node:
        case Variable(name) if name in constants:
            return (Constant(constants[name]),)
        case Operation(func, operands):
            operands = tuple(_fold_node(operand, constants)[0] for operand in operands)
            if all(isinstance(operand, Constant) for operand in operands):
                return (Constant(func(*(operand.value for operand in operands))),)
            return (Operation(func, operands),)
        case Branch(condition, then, otherwise):
            (condition,) = _fold_node(condition, constants)
            if isinstance(condition, Constant):
                return fold_constants(then if condition.value else otherwise, constants)
            return (
                Branch(
                    condition,
                    fold_constants(then, constants),
                    fold_constants(otherwise, constants),
                ),
            )
        case Loop(item, body):
            return (Loop(item, fold_constants(body, constants)),)
        case Generation(body):
            return (Generation(fold_constants(body, constants)),)
    return (node,)


def _pieces(source: str) -> Iterator[Expression | deque[str]]:
    """Yield segments in order: expressions for text and output tags, and tokens for statements."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[0::2], parts[1::2], parts[2::2], strict=False):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag isn't closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield Constant(text.rstrip() if tag[2:3] == "-" else text)
        tokens = deque(_TOKEN_PATTERN.findall(tag[2:-2].strip("-")))
        if tag.startswith("{{"):
            yield _parse_full_expression(tokens)
        elif tag.startswith("{%"):
            yield tokens


def _parse_body(segments: Iterator, *end_keywords: str) -> tuple[Body, str, deque[str]]:
    """Parse up to one of ``end_keywords``; return the nodes, that keyword and its trailing tokens."""
    nodes = []
    for segment in segments:
        if not isinstance(segment, deque):
            nodes.append(segment)
            continue
        match list(segment):
            case [keyword, *rest] if keyword in end_keywords and (
                keyword == "elif" or not rest
            ):
                return tuple(nodes), keyword, deque(rest)
            case ["if", *condition_tokens]:
                nodes.append(_parse_branch(segments, deque(condition_tokens)))
            case ["for", item, "in", "messages"]:
                nodes.append(Loop(item, _parse_body(segments, "endfor")[0]))
            case ["generation"]:
                nodes.append(Generation(_parse_body(segments, "endgeneration")[0]))
            case _:
                raise TemplateError(f"Unexpected statement {' '.join(segment)!r}")
    if end_keywords:
        raise TemplateError(f"The template ends before {end_keywords[-1]}")
    return tuple(nodes), "", deque()


def _parse_branch(segments: Iterator, condition_tokens: deque[str]) -> Branch:
    then, end_keyword, tokens = _parse_body(segments, "elif", "else", "endif")
    otherwise = (_parse_branch(segments, tokens),) if end_keyword == "elif" else ()
    if end_keyword == "else":
        otherwise = _parse_body(segments, "endif")[0]
    return Branch(_parse_full_expression(condition_tokens), then, otherwise)


def _parse_full_expression(tokens: deque[str]) -> Expression:
    expression = _parse_expression(tokens)
    if tokens:
        raise TemplateError(f"Unexpected {tokens[0]!r} in an expression")
    return expression


def _parse_expression(tokens: deque[str], parent_precedence: int = 0) -> Expression:
    """Parse an expression whose operators all bind tighter than ``parent_precedence``."""
    left = _parse_operand(tokens)
    while tokens and tokens[0] == "|":
        tokens.popleft()
        if (name := _next_token(tokens)) not in FILTERS:
            raise TemplateError(f"Unknown filter {name!r}")
        left = Operation(FILTERS[name], (left,))
    while (
        tokens
        and tokens[0] in OPERATORS
        and OPERATORS[tokens[0]][0] > parent_precedence
    ):
        precedence, func = OPERATORS[tokens.popleft()]
        left = Operation(func, (left, _parse_expression(tokens, precedence)))
    return left


def _parse_operand(tokens: deque[str]) -> Expression:
    token = _next_token(tokens)
    if token == "not":
        return Operation(operator.not_, (_parse_expression(tokens, NOT_PRECEDENCE),))
    if token == "(":
        inner = _parse_expression(tokens)
        if _next_token(tokens) == ")":
            return inner
    elif token in ("true", "false"):
        return Constant(token == "true")
    elif token.isdecimal():
        return Constant(int(token))
    elif len(token) > 1 and token[0] in "'\"":
        return Constant(
            re.sub(
                r"\\(.)", lambda match: _ESCAPES.get(match[1], match[1]), token[1:-1]
            )
        )
    elif token[0].isalpha():
        return Variable(token)
    raise TemplateError(f"Malformed expression at {token!r}")


def _next_token(tokens: deque[str]) -> str:
    if not tokens:
        raise TemplateError("An expression ends too early")
    return tokens.popleft()
