from tinetrack.cli import main

main()
