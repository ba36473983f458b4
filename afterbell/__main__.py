"""Entry point for `python -m afterbell` and `spark-submit`."""

from afterbell.cli import main

if __name__ == "__main__":
    main()
