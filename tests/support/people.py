"""Row builders for synthetic resident test data."""

from datetime import date, datetime, time

from wardline.operators.extract import HEADER

DEFAULT_DOB = datetime(1940, 5, 17)


def person(person_id: int, **values) -> dict:
    return {
        "person_id": person_id,
        "surname": f"Surname{person_id}",
        "dob": DEFAULT_DOB,
        "rv": 0,
    } | values


def address(person_id: int, upn: int | None, **values) -> dict:
    return {"person_id": person_id, "upn": upn, "rv": 0} | values


def change(
    version: int, table_name: str, person_id: int, op: str = "U", **values
) -> dict:
    """Build a change log row, committed by default on day ``version`` of December 2025."""
    base_row = {
        "version": version,
        "table_name": table_name,
        "person_id": person_id,
        "op": op,
    }
    return base_row | {"committed_at": datetime(2025, 12, version)} | values


def event(event_id: int, person_id: int | None, kind: str, day: date, **values) -> dict:
    """Build a care event row, recorded by default at noon on the event date."""
    base_row = {
        "event_id": event_id,
        "person_id": person_id,
        "feed": "hospital",
        "kind": kind,
    }
    return (
        base_row
        | {"event_date": day, "recorded_at": datetime.combine(day, time(12))}
        | values
    )


def make_data_line(upn: int | str, surname: str = "Ash") -> str:
    return f"{upn}|||{surname}|||17/05/1940||||0|X"


def make_file_lines(
    file_id: int, period_date: date, sent_at: datetime, *lines: str
) -> list[dict]:
    """Build the ``file_lines`` rows for one file with a valid header."""
    metadata = {"file_id": file_id, "period_date": period_date, "sent_at": sent_at}
    numbered_lines = enumerate([HEADER, *lines], start=1)
    return [
        metadata | {"line_no": line_no, "raw_line": line.encode()}
        for line_no, line in numbered_lines
    ]
