"""Compile catalog equations to Spark SQL expressions.

Equations use Python's operators, and Spark's ``/``, ``%`` and ``pow`` differ from them at zero and for negative
numbers. The standard library parses the text; this module only translates each operator to Spark SQL. Catalog text is
never executed as Python or interpolated into SQL.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from regiscale.functions.lookups import literal_sql

_NUMBER_PATTERN = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TERM_RE = re.compile(rf"(?P<number>{_NUMBER_PATTERN})|[^\W\d]\w*")
_ALLOWED_CHARS_RE = re.compile(r"[\w.+\-*/%() \t\r\n]+")
_THRESHOLD_RE = re.compile(rf"\s*[+-]?{_NUMBER_PATTERN}\s*")

# Spark's remainder has the dividend's sign and Python's has the divisor's. On a mismatch they differ by one divisor.
_MOD_SIGN_MISMATCH_SQL = "signum(try_mod({a}, {b})) * signum({b}) < 0"
# Multiplying by the reciprocal of zero gives the same infinity or NaN as IEEE division.
_DIVIDE_BY_ZERO_SQL = "{a} * pow({b}, -1D)"
_BINARY_OP_SQL = {
    ast.Add: "({a} + {b})",
    ast.Sub: "({a} - {b})",
    ast.Mult: "({a} * {b})",
    ast.Div: "coalesce(try_divide({a}, {b}), " + _DIVIDE_BY_ZERO_SQL + ")",
    ast.Mod: "coalesce(try_mod({a}, {b}) + if("
    + _MOD_SIGN_MISMATCH_SQL
    + ", {b}, 0D), double('NaN'))",
    ast.FloorDiv: (
        "coalesce(rint(try_divide({a} - try_mod({a}, {b}), {b})) - if("
        + _MOD_SIGN_MISMATCH_SQL
        + ", 1D, 0D), "
        + _DIVIDE_BY_ZERO_SQL
        + ")"
    ),
    ast.Pow: "if({a} = 1 OR ({a} = -1 AND abs({b}) = double('inf')), 1D, pow({a}, {b}))",
}
# Most templates repeat their operands, so long operands are bound once to keep nested SQL from growing exponentially.
_BIND_OPERANDS_SQL = "transform(array(struct({a} AS a, {b} AS b)), pair -> {result})[0]"
_MAX_REPEATED_SQL_LENGTH = 1000
_UNARY_OP_SQL = {ast.UAdd: "{a}", ast.USub: "(- {a})"}
_DIVISION_OPS = (ast.Div, ast.FloorDiv, ast.Mod)
_ALLOWED_NODES = (
    ast.BinOp,
    ast.UnaryOp,
    ast.Name,
    ast.Load,
    ast.Constant,
    *_BINARY_OP_SQL,
    *_UNARY_OP_SQL,
)


class MalformedEquation(ValueError):
    """Raised when the text is not a valid arithmetic expression with at least one variable."""


def disable_whole_stage_codegen(sql: str) -> str:
    """Wrap an expression containing many equations so that it is excluded from whole-stage code generation.

    Whole-stage codegen puts a projection into a single method, and the JVM does not JIT-compile methods over 8 KB.
    Spark compiles a projection that contains a lambda separately, in small methods, so this adds a no-op lambda.
    """
    return f"if(exists(array(true), always -> always), {sql}, NULL)"


@dataclass(frozen=True)
class Equation:
    """An arithmetic expression of variable names, numbers, parentheses, unary signs and ``+ - * / // % **``."""

    text: str
    operands: tuple[str, ...]
    tree: ast.expr = field(compare=False, repr=False)

    @classmethod
    def from_text(cls, text: str) -> Equation:
        """Parse an equation, or raise ``MalformedEquation``."""
        operand_indices: dict[str, int] = {}

        def substitute_placeholder(match: re.Match) -> str:
            # Use placeholders because Python would reject a variable named "yield" and Unicode-normalise other names.
            return (
                f" {match[0]} "
                if match["number"]
                else f" _{operand_indices.setdefault(match[0], len(operand_indices))} "
            )

        if not _ALLOWED_CHARS_RE.fullmatch(text) or "..." in text:
            raise MalformedEquation(text)
        try:
            tree = ast.parse(
                " ".join(_TERM_RE.sub(substitute_placeholder, text).split()),
                mode="eval",
            ).body
        except (SyntaxError, RecursionError) as error:
            raise MalformedEquation(text) from error
        if not operand_indices or not all(
            isinstance(node, _ALLOWED_NODES) for node in ast.walk(tree)
        ):
            raise MalformedEquation(text)
        return cls(text, tuple(operand_indices), tree)

    def sql(self, resolve_column: Callable[[str], str]) -> str:
        """Return SQL that evaluates the equation in IEEE doubles. ``resolve_column`` maps each operand to its column.

        The result is null if any operand is null or the final value is not finite. Intermediate infinities are allowed.
        """
        not_null_sql = " AND ".join(
            f"{resolve_column(name)} IS NOT NULL" for name in self.operands
        )
        result_sql = self._spell(self.tree, resolve_column)
        return f"if({not_null_sql} AND abs({result_sql}) < double('inf'), {result_sql}, NULL)"

    def zero_divisor_sql(self, resolve_column: Callable[[str], str]) -> str:
        """Return a SQL predicate that is true where any divisor in the equation is 0."""
        divisions = [
            n
            for n in ast.walk(self.tree)
            if isinstance(n, ast.BinOp) and isinstance(n.op, _DIVISION_OPS)
        ]
        return (
            " OR ".join(
                f"{self._spell(node.right, resolve_column)} = 0" for node in divisions
            )
            or "false"
        )

    def _spell(self, node: ast.expr, resolve_column: Callable[[str], str]) -> str:
        if isinstance(node, ast.Name):
            return resolve_column(self.operands[int(node.id[1:])])
        if isinstance(node, ast.Constant):
            return literal_sql(float(str(node.value)))
        if isinstance(node, ast.UnaryOp):
            return _UNARY_OP_SQL[type(node.op)].format(
                a=self._spell(node.operand, resolve_column)
            )
        template = _BINARY_OP_SQL[type(node.op)]
        a = self._spell(node.left, resolve_column)
        b = self._spell(node.right, resolve_column)
        if template.count("{a}") > 1 and len(a) + len(b) > _MAX_REPEATED_SQL_LENGTH:
            return _BIND_OPERANDS_SQL.format(
                a=a, b=b, result=template.format(a="pair.a", b="pair.b")
            )
        return template.format(a=a, b=b)


@dataclass(frozen=True)
class Criterion:
    """A condition of the form ``equation>=threshold``. Regions below the threshold get zero weight."""

    equation: Equation
    threshold: float

    @classmethod
    def from_text(cls, text: str) -> Criterion:
        """Parse a criterion, or raise ``MalformedEquation``."""
        equation_text, _, threshold_text = text.partition(">=")
        if not _THRESHOLD_RE.fullmatch(threshold_text):
            raise MalformedEquation(text)
        return cls(Equation.from_text(equation_text), float(threshold_text))
