"""A small sandboxed template language for conversations.

    {{ value }}                                   prints a value
    {% for x in list %} ... {% endfor %}          with loop.first, loop.last, loop.index
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}      marks text the model should learn to write

Values are literals, names, ``a.b`` (a key, never a Python attribute),
``==``, ``!=``, ``in``, ``+``, ``and``, ``or``, ``not`` and ``value | filter``.
A template is parsed into a syntax tree, constants are folded, and the tree
becomes nested Python closures; rendering evaluates no source text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

# Escaped text holds no angle bracket, so no marker can occur in it.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: str) -> str:
    """Text without angle brackets, from which ``unescape`` makes the original."""
    for plain, escaped in ESCAPES:
        text = text.replace(plain, escaped)
    return text


def unescape(text: str) -> str:
    for plain, escaped in reversed(ESCAPES):
        text = text.replace(escaped, plain)
    return text


def _length(value: Any) -> int:
    """Entries of a list or mapping, else characters as shown; 0 for a missing value."""
    return len(value) if isinstance(value, (Mapping, list, tuple)) else len(_shown(value))


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": lambda v: escape(_shown(v)),
    "trim": lambda v: _shown(v).strip(),
    "lower": lambda v: _shown(v).lower(),
    "upper": lambda v: _shown(v).upper(),
    "length": _length,
}


class TemplateError(ValueError):
    """A template that does not follow the language."""


@dataclass
class Output:
    """Rendered text and the code point ranges of generated parts."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


@dataclass(frozen=True)
class Node:
    """``kind`` of syntax, with its value or name and its parts."""

    kind: str
    value: Any = None
    parts: tuple = ()


_PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.()|+]))""")
_CONSTANTS = {"true": True, "false": False, "none": None}
_WORDS = {"and", "or", "not", "in"}


class _Expression:
    """Parses one expression by descending through its precedence levels."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, Any]] = []
        source, at = source.rstrip(), 0
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:]!r}")
            text, number, name, sign = found.groups()
            self.tokens.append(
                ("value", text[1:-1]) if text is not None else ("value", int(number)) if number
                else ("sign", name) if name in _WORDS else ("name", name) if name else ("sign", sign)
            )
            at = found.end()
        self.at = 0

    def parse(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def took(self, *signs: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at] in [("sign", s) for s in signs]:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def name(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError("a name is missing")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def chain(self, operand: Callable[[], Node], *signs: str) -> Node:
        node = operand()
        while sign := self.took(*signs):
            node = Node("binary", sign, (node, operand()))
        return node

    def either(self) -> Node:
        return self.chain(self.both, "or")

    def both(self) -> Node:
        return self.chain(self.negated, "and")

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.took("not") else self.compared()

    def compared(self) -> Node:
        return self.chain(self.joined, "==", "!=", "in")

    def joined(self) -> Node:
        return self.chain(self.filtered, "+")

    def filtered(self) -> Node:
        if self.took("("):
            node = self.either()
            if not self.took(")"):
                raise TemplateError("a bracket is open")
        elif self.at < len(self.tokens) and self.tokens[self.at][0] == "value":
            node = Node("constant", self.tokens[self.at][1])
            self.at += 1
        else:
            name = self.name()
            node = Node("constant", _CONSTANTS[name]) if name in _CONSTANTS else Node("name", name)
        while sign := self.took(".", "|"):
            name = self.name()
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            node = Node("key" if sign == "." else "filter", name, (node,))
        return node


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    pieces: list[tuple[str, str]] = []
    at = 0
    for found in _PIECE.finditer(source):
        pieces.append(("text", source[at : found.start()]))
        pieces.append(("print", found[1]) if found[1] is not None else ("tag", found[2].strip()))
        at = found.end()
    pieces.append(("text", source[at:]))
    pieces.reverse()

    def block(*ends: str) -> tuple[Node, str]:
        nodes = []
        while pieces:
            kind, text = pieces.pop()
            if kind == "text":
                nodes.append(Node("text", text))
            elif kind == "print":
                nodes.append(Node("print", None, (_Expression(text).parse(),)))
            elif text.split(" ")[0] in ends:
                return Node("block", None, tuple(nodes)), text
            else:
                nodes.append(tag(text))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return Node("block", None, tuple(nodes)), ""

    def tag(text: str) -> Node:
        word, _, rest = text.partition(" ")
        if word == "for" and (found := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip(), re.DOTALL)):
            return Node("for", found[1], (_Expression(found[2]).parse(), block("endfor")[0]))
        if word == "generation":
            return Node("generation", None, (block("endgeneration")[0],))
        if word == "if":
            body, end = block("elif", "else", "endif")
            if end.startswith("elif"):
                other = tag("if" + end[4:])
            else:
                other = block("endif")[0] if end == "else" else Node("block")
            return Node("if", None, (_Expression(rest).parse(), body, other))
        raise TemplateError(f"unknown tag {text!r}")

    return block()[0]


def fold(node: Node) -> Node:
    """The tree with constant parts computed and neighbouring texts joined."""
    parts = tuple(fold(p) for p in node.parts)
    node = Node(node.kind, node.value, parts)
    if node.kind in ("binary", "not", "filter") and all(p.kind == "constant" for p in parts):
        return Node("constant", _value(node)({}))
    if node.kind == "print" and parts[0].kind == "constant":
        return Node("text", _shown(parts[0].value))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        flat: list[Node] = []
        for part in (q for p in parts for q in (p.parts if p.kind == "block" else (p,))):
            if part.kind == "text" and flat and flat[-1].kind == "text":
                flat[-1] = Node("text", flat[-1].value + part.value)
            elif part != Node("text", ""):
                flat.append(part)
        return Node("block", None, tuple(flat))
    return node


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


def _key(value: Any, name: str) -> Any:
    return value.get(name) if isinstance(value, Mapping) else None


def _sum(a: Any, b: Any) -> Any:
    return a + b if type(a) is type(b) is int else _shown(a) + _shown(b)


_BINARY: dict[str, Callable[[Callable, Callable], Callable]] = {
    "or": lambda a, b: lambda env: a(env) or b(env),
    "and": lambda a, b: lambda env: a(env) and b(env),
    "==": lambda a, b: lambda env: a(env) == b(env),
    "!=": lambda a, b: lambda env: a(env) != b(env),
    "in": lambda a, b: lambda env: a(env) in (b(env) or ()),
    "+": lambda a, b: lambda env: _sum(a(env), b(env)),
}


def _value(node: Node) -> Callable[[Mapping], Any]:
    """A closure that computes an expression from the names in scope."""
    value, parts = node.value, [_value(p) for p in node.parts]
    if node.kind == "constant":
        return lambda env: value
    if node.kind == "name":
        return lambda env: env.get(value)
    if node.kind == "key":
        return lambda env: _key(parts[0](env), value)
    if node.kind == "filter":
        return lambda env: FILTERS[value](parts[0](env))
    if node.kind == "not":
        return lambda env: not parts[0](env)
    return _BINARY[value](*parts)


def _writer(node: Node) -> Callable[[Mapping, Output], None]:
    """A closure that writes a part of the template."""
    if node.kind == "text":
        return lambda env, out: out.write(node.value)
    if node.kind == "print":
        shown = _value(node.parts[0])
        return lambda env, out: out.write(_shown(shown(env)))
    if node.kind == "block":
        writers = [_writer(p) for p in node.parts]

        def block(env: Mapping, out: Output) -> None:
            for write in writers:
                write(env, out)

        return block
    if node.kind == "if":
        test, body, other = _value(node.parts[0]), _writer(node.parts[1]), _writer(node.parts[2])
        return lambda env, out: (body if test(env) else other)(env, out)
    body = _writer(node.parts[-1])
    if node.kind == "generation":

        def generation(env: Mapping, out: Output) -> None:
            start = out.size
            body(env, out)
            out.spans.append((start, out.size))

        return generation
    items = _value(node.parts[0])

    def loop(env: Mapping, out: Output) -> None:
        values = list(items(env) or ())
        for i, value in enumerate(values):
            around = {"first": i == 0, "last": i == len(values) - 1, "index": i + 1}
            body({**env, node.value: value, "loop": around}, out)

    return loop


def compile_template(source: str) -> Callable[[Mapping], tuple[str, list[tuple[int, int]]]]:
    """A function from the template's names to the text and its generated ranges."""
    write = _writer(fold(parse(source)))

    def render(names: Mapping) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.parts), out.spans

    return render
