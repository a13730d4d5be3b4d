"""The program that cleans a folder of JSON files."""

from __future__ import annotations

from shoplake.jobs import clean_files
from shoplake.plans import layers as L
from shoplake.session import configure


def test_every_line_of_the_folder_s_json_files_is_cleaned_and_nothing_else(spark, tmp_path, monkeypatch):
    configure(spark)

    def event(user: str) -> str:
        return f'{{"user_id":"{user}","event_type":"purchase","item_id":"i","timestamp":"2026-03-01T10:00:00"}}'

    # Made-up files: one event, many events, broken lines, an array, and files that play no part.
    files = {"raw/one.json": event("a"), "raw/many.json": "\n".join([event("b"), "", "{broken", event("b"), f"[{event('c')},{event('d')}]"]),
             "raw/windows.json": event("e") + "\r\n" + event("f"), "raw/empty.json": "", "raw/notes.txt": event("x"),
             "raw/more/deep.json": event("y"), "raw/day=1/deep.json": event("z")}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    monkeypatch.setenv("BRONZE_BUCKET", str(tmp_path / "raw"))
    monkeypatch.setenv("SILVER_BUCKET", str(tmp_path / "silver"))
    clean_files.main()
    silver = L.current_silver(spark, L.Layers(raw="-", silver=str(tmp_path / "silver"), gold="-")).collect()
    assert sorted(r.user_id for r in silver) == list("abcdef")
    assert len({r.processing_timestamp for r in silver}) == 1
    assert {name: (tmp_path / name).read_text() for name in files} == {n: t.replace("\r\n", "\n") for n, t in files.items()}
