"""Entry point for ``python -m tellsign`` and ``spark-submit``."""

from tellsign.cli import main

if __name__ == "__main__":
    main()
