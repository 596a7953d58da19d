"""Parse Markdown notes into tasks, meal lines, labels and reflections.

A note looks like this::

    Peso: 80,4
    ## Tarefas
    - [x] Estudo: Ler capítulo 3
    ## Nutrição
    - [x] 200g de arroz + 2 ovos
    ## Reflexão
    Dia ótimo.

Selecting each note's latest version is the only shuffle. Sections, positions and validation
results are computed on arrays within the note's row, so they need no window or join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.functions.columns import evaluate_once
from notelake.functions.text import (
    substring_after,
    substring_before,
    fold,
    has_content,
    strip,
    normalize_line_endings,
)
from notelake.operators.merge import get_latest_records
from notelake.schemas import NOTE_KEY

# Note syntax after case and accent folding: heading marker, section titles and checkboxes.
HEADING_MARKER = "## "
TASKS_TITLE = "tarefas"
MEALS_TITLE = "nutricao"
REFLECTION_TITLE = "reflexao"
DONE_BOX, OPEN_BOX = "- [x]", "- [ ]"


def extract_note_date(file_name: Column) -> Column:
    """Return the file name before its first dot. It should be a date, but is not validated here."""
    return substring_before(file_name, ".")


def get_current_notes(versions: DataFrame) -> DataFrame:
    """Return the latest version of each top-level `*.md` file."""
    file_name = F.col("nome_arquivo")
    markdown_df = versions.filter(file_name.endswith(".md") & ~file_name.contains("/"))
    return get_latest_records(markdown_df, NOTE_KEY, ["modificado_em"])


def normalize_text(notes: DataFrame) -> DataFrame:
    """Normalize case, accents and line endings in `text`."""
    return notes.withColumn("text", fold(normalize_line_endings(F.col("text"))))


def split_sections(notes: DataFrame) -> DataFrame:
    """Replace `text` with `secoes`, an array of (titulo, linhas) sections without blank lines.

    The text is split at every heading marker, even mid-line. Text before the first is a section too.
    """

    def build_section(lines: Column) -> Column:
        title = strip(F.replace(F.get(lines, 0), F.lit("#")))
        return F.struct(title.alias("titulo"), lines.alias("linhas"))

    section_texts = F.split("text", HEADING_MARKER)
    line_lists = F.transform(
        section_texts, lambda text: F.filter(F.split(text, "\n"), has_content)
    )
    sections = F.transform(
        F.filter(line_lists, lambda lines: F.size(lines) > 0), build_section
    )
    return notes.withColumn("secoes", evaluate_once(sections)).drop("text")


def split_note_lines(notes: DataFrame) -> DataFrame:
    """Explode current notes into one row per non-blank normalized line, with its section."""
    return (
        split_sections(normalize_text(notes))
        .select(*NOTE_KEY, F.posexplode("secoes").alias("secao", "s"))
        .select(
            *NOTE_KEY,
            "secao",
            "s.titulo",
            F.posexplode("s.linhas").alias("linha", "texto"),
        )
        .withColumns({name: F.col(name).cast("long") for name in ("secao", "linha")})
    )


def _section_body(section: Column) -> Column:
    return F.slice(section["linhas"], 2, F.size(section["linhas"]))


def _filter_sections_by_title(title: str) -> Column:
    return F.filter("secoes", lambda section: section["titulo"] == title)


def _line_format_error(title: Column, line: Column) -> Column:
    """Return the format error code for a checklist line, or null if the line is valid."""
    missing_checkbox = ~line.contains(DONE_BOX) & ~line.contains(OPEN_BOX)
    missing_category = (title == TASKS_TITLE) & ~line.contains(":")
    return F.when(missing_checkbox, "sem_checklist").when(
        missing_category, "sem_categoria"
    )


def _section_format_errors(section: Column) -> Column:
    """Return the malformed lines of a checklist section as (motivo, texto) structs."""

    def validate_line(line: Column) -> Column:
        return F.struct(
            _line_format_error(section["titulo"], line).alias("motivo"),
            line.alias("texto"),
        )

    return F.filter(
        F.transform(_section_body(section), validate_line),
        lambda line: line["motivo"].isNotNull(),
    )


def parse_notes(notes: DataFrame) -> DataFrame:
    """Parse current notes into one column per content type, keeping one row per note.

    The `extract_*` functions and `quarantine_notes` each read their own column from the result.
    `aceita` is false for a note that is unreadable or has any malformed line.
    """
    checklists = F.filter(
        "secoes", lambda s: s["titulo"].isin(TASKS_TITLE, MEALS_TITLE)
    )
    other_sections = F.filter(
        "secoes",
        lambda s: ~s["titulo"].isin(TASKS_TITLE, MEALS_TITLE, REFLECTION_TITLE),
    )
    last_reflection = F.try_element_at(
        _filter_sections_by_title(REFLECTION_TITLE), F.lit(-1)
    )
    parsed = split_sections(normalize_text(notes)).select(
        *NOTE_KEY,
        "modificado_em",
        extract_note_date(F.col("nome_arquivo")).alias("data_referencia"),
        F.flatten(F.transform(checklists, _section_format_errors)).alias("falhas"),
        F.flatten(
            F.transform(_filter_sections_by_title(TASKS_TITLE), _section_body)
        ).alias("tarefas"),
        F.flatten(
            F.transform(_filter_sections_by_title(MEALS_TITLE), _section_body)
        ).alias("refeicoes"),
        F.filter(
            F.flatten(other_sections["linhas"]), lambda line: line.contains(":")
        ).alias("rotulos"),
        F.array_join(_section_body(last_reflection), "\n").alias("reflexao"),
    )
    return parsed.withColumn("aceita", F.array_size("falhas").eqNullSafe(0))


def quarantine_notes(parsed: DataFrame) -> DataFrame:
    """Return the rejected notes, each with its first error. Any error rejects the whole note."""
    first_error = F.get("falhas", 0)
    return parsed.filter(~F.col("aceita")).select(
        *NOTE_KEY,
        F.coalesce(first_error["motivo"], F.lit("ilegivel")).alias("motivo"),
        first_error["texto"].alias("texto"),
        F.zeroifnull(F.array_size("falhas")).cast("long").alias("n_falhas"),
    )


def _explode_valid_lines(parsed: DataFrame, column: str) -> DataFrame:
    lines = F.posexplode(F.when(F.col("aceita"), F.col(column))).alias("ordem", "texto")
    exploded_df = parsed.select(*NOTE_KEY, "data_referencia", lines)
    return exploded_df.withColumn("ordem", F.col("ordem").cast("long"))


def parse_checklist_items(lines: DataFrame) -> DataFrame:
    """Add the `foi_feito` flag and `corpo`, which is `texto` without its checkbox.

    A checkbox is recognized anywhere in the line but is removed only from the start.
    """
    line = F.col("texto")
    is_done = line.contains(DONE_BOX)
    checkbox = F.when(is_done, DONE_BOX).otherwise(OPEN_BOX)
    body = F.when(
        line.startswith(checkbox), F.substr(line, F.length(checkbox) + 1)
    ).otherwise(line)
    return lines.withColumns({"foi_feito": is_done, "corpo": body})


def validate_checklists(lines: DataFrame) -> DataFrame:
    """Parse the task and meal lines from `split_note_lines`, adding each line's error, if any.

    The quarantine reports only a note's first error. This shows the owner every line to fix.
    """
    checklist_df = lines.filter(
        F.col("titulo").isin(TASKS_TITLE, MEALS_TITLE) & (F.col("linha") > 0)
    )
    return parse_checklist_items(checklist_df).withColumn(
        "motivo", _line_format_error(F.col("titulo"), F.col("texto"))
    )


def extract_tasks(parsed: DataFrame) -> DataFrame:
    """Extract tasks from valid notes, split at the first colon into category and description.

    Effort markers stay in the description; use `tasks.parse_task_effort` to parse them.
    """
    return parse_checklist_items(_explode_valid_lines(parsed, "tarefas")).select(
        *NOTE_KEY,
        "ordem",
        "data_referencia",
        "foi_feito",
        strip(substring_before(F.col("corpo"), ":")).alias("categoria"),
        strip(substring_after(F.col("corpo"), ":")).alias("descricao"),
        F.lit(None).cast("long").alias("quantidade_esforco"),
    )


def extract_meals(parsed: DataFrame) -> DataFrame:
    """Extract meal and exercise lines from valid notes. A line in brackets is a goal."""
    return (
        parse_checklist_items(_explode_valid_lines(parsed, "refeicoes"))
        .withColumn("descricao", strip(F.col("corpo")))
        .withColumn("eh_meta", F.col("descricao").startswith("["))
        .select(
            *NOTE_KEY, "ordem", "data_referencia", "foi_feito", "eh_meta", "descricao"
        )
    )


def extract_attributes(parsed: DataFrame) -> DataFrame:
    """Extract `key: value` labels from valid notes, keeping the last value of a duplicate key."""
    labels = _explode_valid_lines(parsed, "rotulos").select(
        *NOTE_KEY,
        "ordem",
        "data_referencia",
        strip(substring_before(F.col("texto"), ":")).alias("tipo"),
        strip(substring_after(F.col("texto"), ":")).alias("valor"),
    )
    return get_latest_records(labels, [*NOTE_KEY, "tipo"], ["ordem"]).drop("ordem")


def extract_reflections(parsed: DataFrame) -> DataFrame:
    """Extract the last reflection section of each valid note; null if the note has none."""
    return parsed.filter("aceita").select(
        *NOTE_KEY, "data_referencia", F.col("reflexao").alias("descricao")
    )
