from plotmill.cli import main

main()
