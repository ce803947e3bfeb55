"""``python -m eventlens`` runs the job command line."""

import sys

from eventlens.jobs import main

sys.exit(main())
