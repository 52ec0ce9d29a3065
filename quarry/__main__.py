"""``python -m quarry``: see ``quarry.cli``."""

from quarry.cli import main

main()
