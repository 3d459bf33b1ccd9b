"""Entry point for ``python -m shopsignal`` and ``spark-submit shopsignal/__main__.py``."""

from shopsignal.cli import main

if __name__ == "__main__":
    main()
