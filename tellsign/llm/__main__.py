"""Entry point for ``python -m tellsign.llm`` and ``spark-submit``."""

from tellsign.llm.cli import main

if __name__ == "__main__":
    main()
