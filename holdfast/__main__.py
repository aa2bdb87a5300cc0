"""Entry point for ``python -m holdfast JOB --data-dir FOLDER``. Can also be passed to ``spark-submit``."""

from holdfast.cli import main

if __name__ == "__main__":
    main()
