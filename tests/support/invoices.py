"""Builders for small carrier invoice worksheets. All names and amounts are synthetic."""

from tests.support.books import ssn


def life_report(books, current=(), adjustments=(), **metadata) -> None:
    """Add a life report built from (member, LIFE premium, V LIFE premium) rows."""
    header = ["CERT NO.", "NAME", "LIFE", "V LIFE"]
    billed, adjusted = (
        [[ssn(n), "A Name", *row] for n, *row in s] for s in (current, adjustments)
    )
    rows = [["Current Premium"], header, *billed, ["Adjustments"], header, *adjusted]
    books.sheet("life_sheets", "Report", rows, **metadata)


def add_vision_invoice(books, *lines, **metadata) -> None:
    """Add a vision invoice from (name, contract type, premium, optional COBRA end date) lines."""
    header = ["Product Type", "Subscriber Name", "Contract Type", " Premium Amount"]
    header.append("COBRA End Date")
    rows = [[], header, *(["VIS", *line] for line in lines)]
    books.sheet("vision_sheets", "Membership Details", rows, **metadata)
