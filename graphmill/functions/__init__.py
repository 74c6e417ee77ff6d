"""Column expressions shared by the operators. All run inside the JVM."""

from graphmill.functions.iris import local_name, percent_encode, to_iri
from graphmill.functions.names import clean_name
from graphmill.functions.text import split_values, strip_ws

__all__ = ["clean_name", "local_name", "percent_encode", "split_values", "strip_ws", "to_iri"]
