import pytest

from notelake import schemas, tables
from notelake.plans import ingest
from notelake.sources.lake import Lake
from tests.support import assert_rows_equal, failing_write, make_df, rows_of, utc

TWO_TASKS_NOTE = "Peso: 80\n## Tarefas\n- [x] a: b\n- [ ] c: d"
ONE_MEAL_NOTE = "## Nutrição\n- [x] ovo"
# Intentionally malformed: plain text inside a checklist section.
MALFORMED_NOTE = "## Tarefas\nprosa"


def make_note_versions(spark, *notes):
    rows = [
        (1, name, utc(2026, 7, day), utc(2026, 8, 1), text) for name, day, text in notes
    ]
    return make_df(spark, schemas.NOTES, rows)


def write_files(root, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_loads_whole_markdown_files_and_preserves_file_names(lake, tmp_path):
    names = [
        "Sem título 1.md",
        "treino A+B 100%.md",
        "a%20b.md",
        "às 10:30 [x]*.md",
        "a.gz.md",
    ]
    skipped = ["7/a.MD", "7/a.md.bak", "7/_a=b.md", "7/.a.md"]
    skipped += ["7/ano=2025/a.md", "7/b.md/a.md", "a.md"]
    files = {f"7/{name}": "\ufeffé\r\nb\rc\n".encode() for name in names}
    # latin.md intentionally contains invalid UTF-8.
    edge_cases = {"7/vazio.md": b"", "-8/latin.md": b"p\xe3o", "modelos/a.md": b"x"}
    root = write_files(
        tmp_path / "minhas notas", files | dict.fromkeys(skipped, b"x") | edge_cases
    )

    notes = ingest.load_note_files(lake, root)
    assert_rows_equal(
        notes.select("owner_id", "nome_arquivo", "text"),
        [(7, name, "\ufeffé\nb\nc\n") for name in names] + [(-8, "latin.md", None)],
    )
    assert_rows_equal(
        lake.read(tables.UNREADABLE_FILES),
        [
            (f"{root}/-8/latin.md", "utf8_invalido"),
            (f"{root}/modelos/a.md", "sem_dono"),
        ],
    )


def test_listed_but_missing_file_is_quarantined(lake, tmp_path):
    root = write_files(tmp_path / "notes", {"7/a.md": b"x"})
    (tmp_path / "notes/7/gone.md").symlink_to("nowhere")
    assert rows_of(ingest.load_note_files(lake, root), "nome_arquivo") == [("a.md",)]
    assert rows_of(lake.read(tables.UNREADABLE_FILES)) == [
        (f"{root}/7/gone.md", "desaparecido")
    ]


def test_loads_flat_directory_for_single_owner(lake, tmp_path):
    root = write_files(tmp_path / "notes", {"a.md": b"x", "5/b.md": b"y"})
    assert rows_of(
        ingest.load_note_files(lake, root, owner_id=3), "owner_id", "text"
    ) == [(3, "x")]
    with pytest.raises(FileNotFoundError):
        ingest.load_note_files(lake, f"{root}/absent")


def test_empty_output_keeps_table_snapshot_but_clears_quarantine(spark, lake):
    ingest.ingest_notes(
        lake,
        make_note_versions(
            spark, ("a.md", 1, TWO_TASKS_NOTE), ("b.md", 1, MALFORMED_NOTE)
        ),
    )
    row_counts = ingest.ingest_notes(
        lake, make_note_versions(spark, ("b.md", 2, ONE_MEAL_NOTE))
    )
    assert row_counts == {
        "bronze.notas_tarefas": 0,
        "bronze.notas_nutricao": 1,
        "bronze.notas_atributos": 0,
        "bronze.notas_introspeccao": 1,
        "quarantine.notas": 0,
    }
    assert lake.read(tables.TASKS).count() == 2
    assert lake.read(tables.REJECTED_NOTES).isEmpty()


def test_stale_version_is_still_ignored_after_empty_run(spark, lake):
    ingest.ingest_notes(lake, make_note_versions(spark, ("a.md", 2, "Peso: 80")))
    ingest.ingest_notes(lake, make_note_versions(spark))
    result = ingest.ingest_changed_notes(
        lake, make_note_versions(spark, ("a.md", 1, "Peso: 70"))
    )
    assert rows_of(result, "acao") == [("ignorada",)]
    assert rows_of(lake.read(tables.LABELS), "valor") == [("80",)]


FIRST_BATCH = [
    ("2026-01-01.md", 2, TWO_TASKS_NOTE),
    ("2026-02-01.md", 2, TWO_TASKS_NOTE),
    ("2026-03-01.md", 2, MALFORMED_NOTE),
    ("2026-03-02.md", 2, TWO_TASKS_NOTE),
    ("2026-03-03.md", 2, ONE_MEAL_NOTE),
]
SECOND_BATCH = [
    ("2026-01-01.md", 3, ""),
    ("2026-02-01.md", 3, MALFORMED_NOTE),
    ("2026-03-01.md", 3, ONE_MEAL_NOTE),
    ("2026-03-02.md", 1, MALFORMED_NOTE),
    ("sem data.md", 1, TWO_TASKS_NOTE),
]


def test_incremental_ingest_upserts_notes_and_ignores_stale_versions(spark, lake):
    ingest.ingest_notes(lake, make_note_versions(spark, *FIRST_BATCH))
    assert_rows_equal(
        ingest.ingest_changed_notes(
            lake, make_note_versions(spark, *SECOND_BATCH)
        ).drop("owner_id"),
        [
            ("2026-01-01.md", "editada", 4, 1),
            ("2026-02-01.md", "editada", 4, 0),
            ("2026-03-01.md", "editada", 0, 2),
            ("2026-03-02.md", "ignorada", 4, 4),
            ("sem data.md", "nova", 0, 4),
        ],
    )
    files_before = lake.read(tables.TASKS).inputFiles()
    ingest.merge_notes(lake, make_note_versions(spark, *SECOND_BATCH))
    assert lake.read(tables.TASKS).inputFiles() == files_before


def test_retry_completes_partially_failed_merge(spark, lake, tmp_path):
    ingest.merge_notes(lake, make_note_versions(spark, *FIRST_BATCH))
    with failing_write(tables.MEALS):
        ingest.merge_notes(lake, make_note_versions(spark, *SECOND_BATCH))
    ingest.merge_notes(lake, make_note_versions(spark, *SECOND_BATCH))

    full_load_lake = Lake(spark, str(tmp_path / "at_once"), catalog_prefix=None)
    ingest.ingest_notes(
        full_load_lake, make_note_versions(spark, *FIRST_BATCH, *SECOND_BATCH)
    )
    for spec in [*ingest.EXTRACTIONS, tables.NOTE_VERSIONS]:
        assert_rows_equal(lake.read(spec), full_load_lake.read(spec))
