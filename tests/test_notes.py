import pytest

from notelake import schemas
from notelake.operators import notes
from notelake.operators.tasks import parse_task_effort
from tests.support import assert_rows_equal, make_df, rows_of, utc

# Synthetic diary entry used as test data.
NOTE = """---
Peso: 80,0
Satisfação: 4
---
## Tarefas
- [x] Estudo: Ler capítulo 3 ++
- [ ] Casa: Feira às 10:30
## Nutrição
- [X] 200g de arroz + 2 ovos
- [x] [Academia - 90min]
- [ ] 1 copo de suco
## Reflexão
Dia ótimo.

Dormi cedo.
"""


def parse_note(spark, text):
    saved_at = utc(2026, 7, 2)
    version = (1, "2026-07-02.md", saved_at, saved_at, text)
    return notes.parse_notes(make_df(spark, schemas.NOTES, [version]))


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_extracts_labels_tasks_meals_and_reflection(spark, ending):
    parsed = parse_note(spark, NOTE.replace("\n", ending))
    note_key, day = (1, "2026-07-02.md"), "2026-07-02"
    assert_rows_equal(
        notes.extract_attributes(parsed),
        [(*note_key, day, "peso", "80,0"), (*note_key, day, "satisfacao", "4")],
    )
    assert rows_of(notes.extract_tasks(parsed)) == [
        (*note_key, 0, day, True, "estudo", "ler capitulo 3 ++", None),
        (*note_key, 1, day, False, "casa", "feira as 10:30", None),
    ]
    assert rows_of(notes.extract_meals(parsed)) == [
        (*note_key, 0, day, True, False, "200g de arroz + 2 ovos"),
        (*note_key, 1, day, True, True, "[academia - 90min]"),
        (*note_key, 2, day, False, False, "1 copo de suco"),
    ]
    assert rows_of(notes.extract_reflections(parsed)) == [
        (*note_key, day, "dia otimo.\ndormi cedo.")
    ]
    assert notes.quarantine_notes(parsed).isEmpty()


def test_parses_effort_from_task_description(spark):
    tasks = parse_task_effort(notes.extract_tasks(parse_note(spark, NOTE)))
    assert rows_of(tasks, "descricao", "quantidade_esforco") == [
        ("ler capitulo 3", 2),
        ("feira as 10:30", None),
    ]


@pytest.mark.parametrize(
    ("text", "verdict"),
    [
        (NOTE + "## Nutrição\n Só café \nnada", ("sem_checklist", " so cafe ", 2)),
        (NOTE + "## Tarefas\n- [ ] varrer", ("sem_categoria", "- [ ] varrer", 1)),
        (
            NOTE.replace("- [ ] Casa", "### Manhã\n- [ ] Casa"),
            ("sem_checklist", "#", 1),
        ),
        (
            "## Nutrição\nprimeiro\n## Tarefas\n- [x] segundo",
            ("sem_checklist", "primeiro", 2),
        ),
        (None, ("ilegivel", None, 0)),
    ],
)
def test_malformed_line_quarantines_entire_note(spark, text, verdict):
    parsed = parse_note(spark, text)
    assert rows_of(notes.quarantine_notes(parsed), "motivo", "texto", "n_falhas") == [
        verdict
    ]
    assert notes.extract_tasks(parsed).isEmpty()
    assert notes.extract_meals(parsed).isEmpty()
    assert notes.extract_attributes(parsed).isEmpty()
    assert notes.extract_reflections(parsed).isEmpty()


def test_indented_checkbox_is_parsed_but_not_stripped_and_positions_span_sections(
    spark,
):
    parsed = parse_note(
        spark, "## Tarefas\n  - [x] a: b\n## Outra\n## Tarefas\n- [ ] :"
    )
    assert rows_of(
        notes.extract_tasks(parsed), "ordem", "foi_feito", "categoria", "descricao"
    ) == [
        (0, True, "- [x] a", "b"),
        (1, False, "", ""),
    ]


def test_duplicate_label_keeps_last_value_even_when_empty(spark):
    labels = notes.extract_attributes(
        parse_note(spark, "Peso: 81\n## Hora: 10:30\nPeso:")
    )
    assert_rows_equal(labels.select("tipo", "valor"), [("peso", ""), ("hora", "10:30")])


@pytest.mark.parametrize(
    ("text", "reflection"),
    [
        ("", None),
        ("## Reflexão\nantes\n## Reflexão", ""),
        ("## Reflexão\n a ## b", " a "),
        ("## Reflexão\n" + "linha\n" * 20_000, "\n".join(["linha"] * 20_000)),
    ],
    ids=["absent", "last is empty", "cut mid-line", "long"],
)
def test_extracts_reflection_text(spark, text, reflection):
    assert rows_of(notes.extract_reflections(parse_note(spark, text)), "descricao") == [
        (reflection,)
    ]


def test_get_current_notes_keeps_only_latest_version_of_markdown_files(spark):
    earlier, later = utc(2026, 1, 1), utc(2026, 1, 2)
    versions = [(1, "a.md", later, earlier, "new")] * 2 + [
        (1, "a.md", earlier, later, "old")
    ]
    ignored_files = [
        (1, name, later, later, "") for name in ("a.MD", "a.md.bak", "old/a.md")
    ]
    current = notes.get_current_notes(
        make_df(spark, schemas.NOTES, versions + ignored_files)
    )
    assert rows_of(current, "nome_arquivo", "text") == [("a.md", "new")]
