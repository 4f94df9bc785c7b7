"""Written tables and connected components, as the text operators use them."""

from shopflow.operators.graph import components, written

__all__ = ["components", "written"]
