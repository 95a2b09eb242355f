from daywatch.cli import main

main()
