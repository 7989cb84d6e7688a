"""Compile chat templates into closures that render turns and record training loss spans."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from operator import itemgetter

from duebook.llm.template_syntax import (
    Body,
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Node,
    Operation,
    TemplateError,
    Value,
    Variable,
    fold_constants,
    parse,
)

_LOOP_VARIABLES = ("loop.index0", "loop.index", "loop.first", "loop.last")


class ChatTemplate:
    """A compiled template with bound constants and one top-level loop over ``messages``.

    Inside the loop, the item exposes ``role`` and ``text``, and ``loop`` exposes ``index0``,
    ``index``, ``first`` and ``last``. Roles and texts are escaped so they contain none of the
    ``control_strings``. Text in a ``generation`` block is the model's training target.
    """

    def __init__(
        self, source: str, control_strings: Collection[str] = (), **constants: Value
    ) -> None:
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise TemplateError(
                "A control string needs two characters or more, and no backslash"
            )
        escape_pattern = "|".join(map(re.escape, ["\\", *control_strings]))
        self._to_escape = re.compile(rf"(?={escape_pattern}).", re.DOTALL)
        self._needs_escape = re.compile(escape_pattern).search

        self.tree = fold_constants(parse(source), constants)
        loop_indices = [
            index for index, node in enumerate(self.tree) if isinstance(node, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one top-level loop over messages"
            )
        loop = self.tree[loop_indices[0]]
        self._variables = (f"{loop.item}.role", f"{loop.item}.text", *_LOOP_VARIABLES)
        self._opening = _compile_body(self.tree[: loop_indices[0]], ())
        self._turn = _compile_body(loop.body, self._variables)
        self._closing = _compile_body(self.tree[loop_indices[0] + 1 :], ())

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        turn_offset: int = 0,
        is_last_chunk: bool = True,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render consecutive (role, text) turns; return the text and generation spans in code points.

        A long conversation can be rendered in chunks: ``turn_offset`` is the number of turns before
        this chunk, and ``is_last_chunk`` indicates that no more follow.
        """
        output = _OutputBuffer()
        last_index = turn_offset + len(turns) - 1
        if turn_offset == 0:
            self._opening({}, output)
        for index, (role, text) in enumerate(turns, turn_offset):
            loop_values = (
                index,
                index + 1,
                index == 0,
                is_last_chunk and index == last_index,
            )
            values = (self.escape(role), self.escape(text), *loop_values)
            self._turn(dict(zip(self._variables, values, strict=True)), output)
        if is_last_chunk:
            self._closing({}, output)
        return "".join(output.texts), output.spans

    def escape(self, text: str) -> str:
        """Double each backslash, and insert one after the first character of each control string."""
        return (
            self._to_escape.sub(r"\g<0>\\", text) if self._needs_escape(text) else text
        )


def unescape(text: str) -> str:
    """Reverse ``ChatTemplate.escape``, regardless of which template escaped the text."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class _OutputBuffer:
    def __init__(self) -> None:
        self.texts: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.texts.append(text)
        self.length += len(text)


_Scope = Mapping[str, Value]
_Renderer = Callable[[_Scope, _OutputBuffer], None]


def _compile_body(body: Body, variables: Collection[str]) -> _Renderer:
    renderers = [_compile_node(node, variables) for node in body]

    def render(scope: _Scope, output: _OutputBuffer) -> None:
        for renderer in renderers:
            renderer(scope, output)

    return renderers[0] if len(renderers) == 1 else render


def _compile_node(node: Node, variables: Collection[str]) -> _Renderer:
    match node:
        case Constant(text):
            return lambda scope, output: output.write(text)
        case Branch(condition, then, otherwise):
            predicate = _compile_expression(condition, variables)
            render_then = _compile_body(then, variables)
            render_else = _compile_body(otherwise, variables)
            return lambda scope, output: (
                render_then if predicate(scope) else render_else
            )(scope, output)
        case Generation(body):
            return _with_loss_span(_compile_body(body, variables))
        case Loop():
            raise TemplateError("The loop over messages must be at the top level")
    evaluate = _compile_expression(node, variables)
    return lambda scope, output: output.write(str(evaluate(scope)))


def _with_loss_span(renderer: _Renderer) -> _Renderer:
    def render(scope: _Scope, output: _OutputBuffer) -> None:
        start = output.length
        prior_span_count = len(output.spans)
        renderer(scope, output)
        output.spans[prior_span_count:] = [(start, output.length)]

    return render


def _compile_expression(
    node: Expression, variables: Collection[str]
) -> Callable[[_Scope], Value]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Variable(name) if name in variables:
            return itemgetter(name)
        case Operation(func, operands):
            evaluators = [
                _compile_expression(operand, variables) for operand in operands
            ]
            return lambda scope: func(*[evaluate(scope) for evaluate in evaluators])
    raise TemplateError(f"Unknown variable {node.name!r}")
