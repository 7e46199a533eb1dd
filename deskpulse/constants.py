"""Values the reports depend on, gathered in one place."""

from __future__ import annotations

import datetime as dt

# Label for tickets whose category has no level-2 area.
FALLBACK_AREA = "Sem categoria (nível 2)"

# The level of the category tree that the reports call the "area".
AREA_LEVEL = 2

# Group "everybody": ignored when choosing a user's main group.
EXCLUDED_GROUPS = (23,)

# Participant role codes: 1 requester, 2 assigned technician, 3 observer.
REQUESTER_ROLE = 1
BLOCKING_ROLES = (1, 2, 3)

# The monitoring bot whose participation removes a ticket from the
# satisfaction report.
EXCLUDED_USERS = (233,)

# Display names of the status codes offered by the report form (5 "solved" is
# not offered and has no label).
STATUS_LABELS = {6: "Fechado", 1: "Novo", 2: "Atribuído", 3: "Planejado", 4: "Pendente"}

# Statuses of the open backlog: new, assigned, planned, pending.
OPEN_STATUSES = (1, 2, 3, 4)

CLOSED_STATUS = 6

# Statuses of tickets nobody works on any more: solved, closed.
SOLVED_STATUSES = (5, 6)

# Rows per page of both web tables and characters of the comment preview.
PAGE_SIZE = 100
PREVIEW_WIDTH = 50

# Default report range and area.
DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)
DEFAULT_AREA = "ORVANTE > TECNOLOGIA"
DEFAULT_BASE_URL = "https://helpdesk.invalid/ticket?id="

# CSV headers of the two exports.
TICKETS_CSV_HEADERS = ("Grupo requisitante", "Área do chamado", "Quantidade de chamados")
SATISFACTION_CSV_HEADERS = ("Chamado", "Área Responsável", "Avaliação da pesquisa", "Comentário")
