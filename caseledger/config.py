"""Site parameters and billing periods.

The literals below are the defaults of a standard installation. Every operator takes
them as arguments, so a deployment with other group names, apps or paths passes its own.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass

# Groups whose members are platform staff and never billed as users.
ADMIN_GROUPS = (
    "System Admins",
    "Platform Support",
    "Ops Admins",
    "Automation Service",
    "Migration Admins",
    "Restricted Admins",
    "Vault Admins",
)

# Email substrings of preview, platform and vendor accounts, which are never billed.
EXCLUDED_EMAIL_PARTS = ("previewuser", "platformco.example", "vendorsupport.example")

# Matter numbers of template and internal workspaces, never registered or managed.
TEMPLATE_MATTERS = ("Sandbox Template", "Master Template", "Internal Ops")

# Client numbers of template clients, never managed.
TEMPLATE_CLIENTS = ("Sandbox Template", "Master Template")

# Statuses of workspaces that are not registered for billing or managed.
EXCLUDED_STATUSES = ("Processing Only",)

# Metered applications.
PROCESSING_APP = "Processing"
TRANSLATION_APP = "Document Translate"
METERED_APPS = (PROCESSING_APP, TRANSLATION_APP)

# Audit actions: a field update, and images created for a document.
FIELD_EDIT_ACTION = 4
IMAGING_ACTION = 13

# Id of the template workspace, which is never metered.
TEMPLATE_WORKSPACE_ID = -1

# Catalog name of the workspace that keeps client, matter and workspace records.
MANAGEMENT_WORKSPACE_NAME = "Workspace Management"

# Status written for workspaces that are gone or archived.
DELETED_STATUS = "Deleted"

# Choice that tags documents whose production images are to be replaced.
IMAGE_TAG_CHOICE_TYPE = "Image Replacement"
IMAGE_TAG_CHOICE = "Replace Images"

# Choice types and choices that put a document into a production, and withhold it there.
RESPONSIVE_TAG = ("Responsiveness", "Responsive")
PRIVILEGED_TAG = ("Privilege", "Privileged")

# What Bates numbers of new productions begin with, and the volume that their load files name.
BATES_PREFIX = "PROD"
DELIVERY_VOLUME = "VOL001"

# Days without any activity after which a workspace counts as inactive.
INACTIVE_DAYS = 30

# Share under which replacement production images are stored.
REPLACEMENT_IMAGE_ROOT = "\\\\images.store.example\\Replacement"

# Billing month used when a job is not told otherwise.
DEFAULT_MONTH = "2026-11"
DEFAULT_BACKFILL_MONTHS = ("2026-10", "2026-11", "2026-12")
DEFAULT_WIDE_MONTHS = ("2026-10", "2026-11")

# Moment to which document tags are restored.
DEFAULT_RESTORE_CUTOFF = "2026-12-01 00:00:00"

# Report-name prefix and user-name fragment of the standard audit and term lookups.
DEFAULT_TERM_REPORT_PREFIX = "202611"
DEFAULT_USER_FRAGMENT = "wyn"

# Relative standard deviation of the approximate distinct counts (1%, so that an
# estimate stays well within 5% of the exact count).
APPROX_RSD = 0.01


@dataclass(frozen=True)
class Period:
    """An inclusive time range, both ends given as ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""

    start: str
    end: str


def month_period(month: str) -> Period:
    """The calendar month ``yyyy-MM`` as an inclusive period ending at its last microsecond."""
    year, mon = (int(p) for p in month.split("-"))
    last_day = calendar.monthrange(year, mon)[1]
    return Period(
        f"{year:04d}-{mon:02d}-01 00:00:00",
        f"{year:04d}-{mon:02d}-{last_day:02d} 23:59:59.999999",
    )


def month_bounds(month: str) -> tuple[str, str]:
    """Midnight of the first day of ``month`` and of the month after it."""
    year, mon = (int(p) for p in month.split("-"))
    return f"{year:04d}-{mon:02d}-01 00:00:00", f"{year + mon // 12:04d}-{mon % 12 + 1:02d}-01 00:00:00"


def month_end_date(month: str) -> str:
    """Midnight of the last day of ``month``: the deletion date stamped by lifecycle jobs."""
    year, mon = (int(p) for p in month.split("-"))
    last_day = calendar.monthrange(year, mon)[1]
    return f"{year:04d}-{mon:02d}-{last_day:02d} 00:00:00"
