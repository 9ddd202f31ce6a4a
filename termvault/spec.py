"""Declarative description of the three staged and stored targets.

One ``TargetSpec`` per target drives label mapping, required-column checks, date parsing,
hashing, constraint checks and merging, so the core table and the two extensions share one
code path instead of three near-identical normalizers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DateType, StringType, StructField, StructType

KEY = ("versao", "tabela", "codigo")


@dataclass(frozen=True)
class TargetSpec:
    """One staged/stored target.

    ``name`` is the target's name in staging and store reports (``termo`` for the core);
    ``sheet_target`` its name where sheets are mapped (``core`` for the core). ``labels`` maps
    exact, trimmed header labels to canonical columns. ``tabela`` is the one terminology table
    an extension draws from; ``None`` means every routed table feeds it.
    """

    name: str
    sheet_target: str
    tabela: str | None
    labels: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    attributes: tuple[str, ...]
    dates: tuple[str, ...]
    not_null: tuple[str, ...]

    @property
    def hashed(self) -> tuple[str, ...]:
        """Content columns fingerprinted into ``row_hash``, in stored order."""
        return self.attributes

    @property
    def columns(self) -> tuple[str, ...]:
        """Stored column order."""
        return (*KEY, *self.attributes, "row_hash")

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(c, DateType() if c in self.dates else StringType(), True)
                for c in self.columns
            ]
        )


# Header labels of core sheets and the canonical column each one fills.
CORE_LABELS = (
    ("Código do Termo", "codigo"),
    ("Código", "codigo"),
    ("Termo", "termo"),
    ("Grupo", "termo"),
    ("Descrição Detalhada do Termo", "descricao"),
    ("Descrição Detalhada", "descricao"),
    ("Descrição detalhada", "descricao"),
    ("Data de início de vigência", "inicio_vigencia"),
    ("Data de fim de vigência", "fim_vigencia"),
    ("Data de fim de implantação", "fim_implantacao"),
)

# Header labels of drug sheets (table 20); the registration label is upper case here.
MEDICAMENTO_LABELS = (
    ("Código do Termo", "codigo"),
    ("Apresentação", "apresentacao"),
    ("Laboratório", "laboratorio"),
    ("REGISTRO ANVISA", "registro_anvisa"),
)

# Header labels of device sheets (table 19); the registration label is title case here.
OPME_LABELS = (
    ("Código do Termo", "codigo"),
    ("Modelo", "modelo"),
    ("Fabricante", "fabricante"),
    ("Registro Anvisa", "registro_anvisa"),
    ("Classe de Risco", "classe_risco"),
    ("NOME TÉCNICO", "nome_tecnico"),
)

CORE = TargetSpec(
    name="termo",
    sheet_target="core",
    tabela=None,
    labels=CORE_LABELS,
    required=("codigo", "termo", "inicio_vigencia", "fim_vigencia", "fim_implantacao"),
    attributes=("termo", "descricao", "inicio_vigencia", "fim_vigencia", "fim_implantacao"),
    dates=("inicio_vigencia", "fim_vigencia", "fim_implantacao"),
    not_null=("versao", "tabela", "codigo", "termo", "row_hash"),
)

MEDICAMENTO = TargetSpec(
    name="medicamento",
    sheet_target="medicamento",
    tabela="20",
    labels=MEDICAMENTO_LABELS,
    required=("codigo",),
    attributes=("apresentacao", "laboratorio", "registro_anvisa"),
    dates=(),
    not_null=("versao", "tabela", "codigo", "row_hash"),
)

OPME = TargetSpec(
    name="opme",
    sheet_target="opme",
    tabela="19",
    labels=OPME_LABELS,
    required=("codigo",),
    attributes=("modelo", "fabricante", "registro_anvisa", "classe_risco", "nome_tecnico"),
    dates=(),
    not_null=("versao", "tabela", "codigo", "row_hash"),
)

TARGETS = (CORE, MEDICAMENTO, OPME)
EXTENSIONS = (MEDICAMENTO, OPME)


def target(name: str) -> TargetSpec:
    """Look a target up by its store name or sheet name."""
    for spec in TARGETS:
        if name in (spec.name, spec.sheet_target):
            return spec
    raise ValueError(f"unknown target {name!r}")
