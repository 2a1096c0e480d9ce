"""Command-line entry point for the batch jobs: ``python -m featurelane``."""

import sys

from featurelane.plans.jobs import main

sys.exit(main())
