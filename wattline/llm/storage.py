"""Intermediate tables of the text operators, written once to the shared folder."""

from wattline.session import stored

__all__ = ["stored"]
