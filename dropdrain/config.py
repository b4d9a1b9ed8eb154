"""Defaults shared by the operators and jobs."""

from __future__ import annotations

from datetime import datetime, timezone

#: The delivery run whose receipts decide completion when no run is named.
DEFAULT_RUN = "r20260501T06"

#: The moment the listing snapshot of the drop sites was taken.
LISTING_AS_OF = datetime(2026, 5, 1, 0, 0, 0, tzinfo=timezone.utc)

#: Text placed between the target identifier and the data key in a delivered file name.
DEFAULT_INFIX = "_sub_"

#: Repositories and deployments routed when none are requested.
DEFAULT_REPOS = ("ar",)
DEFAULT_DEPLOYMENTS = ("production", "staging")

#: Largest package body parsed; larger ones are quarantined before parsing.
MAX_PACKAGE_BYTES = 16384

#: S3-style stores accept at most this many keys per delete request.
DELETE_BATCH = 1000

#: Upper bound on rows of a configuration table compiled into expressions or broadcast.
MAX_CONFIG_ROWS = 10000

#: Event name prefixes of bucket notifications.
CREATED = "ObjectCreated"
REMOVED = "ObjectRemoved"
