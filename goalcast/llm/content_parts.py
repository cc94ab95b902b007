"""Typed content parts of a chat turn, and visitors that convert them to prompt text and token counts."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS_TYPE = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
ATTACHMENT_TYPES = ("image", "audio", "document")

# Every control token starts with one of these prefixes. Escaping inserts an extra backslash after the first character.
ESCAPE_POINT = r"(?<=<)(?=\\*+(?:\||/?s>))|(?<=\[)(?=\\*+/?INST\])"


def escape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPE_POINT, r"\\")


class PartVisitor(ABC):
    """Builds one column expression per part type. Parts with an unknown or null type are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True, eq=False)
class PromptTextVisitor(PartVisitor):
    """Escapes text parts and renders attachments as placeholders that include the part's position in its turn."""

    position: Column

    def text(self, part: Column) -> Column:
        return escape_control_tokens(part["text"])

    def image(self, part: Column) -> Column:
        return F.format_string("<|image_%d|>", self.position)

    def audio(self, part: Column) -> Column:
        return F.format_string("<|audio_%d|>", self.position)

    def document(self, part: Column) -> Column:
        return F.format_string("<|document_%d|>", self.position)


@dataclass(frozen=True)
class TokenExpansionVisitor(PartVisitor):
    """Counts the tokens that a model's encoders expand a placeholder into. A missing size counts as one unit."""

    tile_pixels: int = 448
    per_tile: int = 256
    per_second: int = 25
    per_page: int = 512

    def text(self, part: Column) -> Column:
        return F.lit(0).cast("long")

    def image(self, part: Column) -> Column:
        return (
            self.per_tile
            * _unit_count(part["width"] / self.tile_pixels)
            * _unit_count(part["height"] / self.tile_pixels)
        )

    def audio(self, part: Column) -> Column:
        return self.per_second * _unit_count(part["seconds"])

    def document(self, part: Column) -> Column:
        return self.per_page * _unit_count(part["pages"])


def _unit_count(amount: Column) -> Column:
    return F.when(amount.between(1, 2**31), F.ceil(amount)).otherwise(1)
